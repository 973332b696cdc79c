"""Format conversations as training text with a loss mask, and parse them back. Runs entirely in the JVM."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.reply_trees import BRANCH_COLUMNS, select_top_branches

SEGMENT_TURNS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, then ``open_role``, role, ``close_role``, text and ``end_turn`` for each turn.

    Roles and texts are escaped so they cannot be mistaken for a marker, or for a ``reserved`` string that a
    tokenizer may treat as one. Escaping inserts a backslash after the first character of each such string
    and doubles existing backslashes.
    """

    begin: str = "<s>"
    open_role: str = "<|"
    close_role: str = "|>\n"
    end_turn: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, none of them a backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.open_role,
            self.close_role,
            self.end_turn,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs, one per turn."""
        turn_pattern = "(?s){}(.*?){}(.*?){}".format(
            *map(re.escape, (self.open_role, self.close_role, self.end_turn))
        )
        roles, texts = (
            F.regexp_extract_all(formatted, F.lit(turn_pattern), group)
            for group in (1, 2)
        )

        def unescape_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.zip_with(roles, texts, unescape_turn)

    def under_mask(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask spans, concatenated and unescaped."""
        parts = F.transform(
            spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["stop"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(parts, ""))


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches_per_conversation: int | None = 1,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format the branches that :func:`select_top_branches` picks from each reply tree, keeping their metadata.

    Each row has the ``formatted`` text and its ``loss_spans``: the ``start`` and ``stop`` offsets, in code
    points, of each message from a trained role. A null role or text is rendered as an empty string.

    Nothing is truncated. A branch of up to ``segment_turns`` turns produces one row. A longer one is split at
    turn boundaries into ``n_segments`` rows, which separate tasks write. Concatenating them in ``segment``
    order (zero-based) gives the full conversation. Span offsets are relative to their own segment.
    """
    if segment_turns < 1:
        raise ValueError("A segment holds at least one turn.")
    header = F.concat(
        F.lit(template.open_role),
        template.escape(sanitize_text("role")),
        F.lit(template.close_role),
    )
    turns = select_top_branches(messages, branches_per_conversation).withColumns(
        {
            "segment": F.floor(F.col("turn") / segment_turns),
            "header": F.concat(
                F.when(F.col("turn") == 0, template.begin).otherwise(""), header
            ),
            "body": template.escape(sanitize_text()),
        }
    )
    turn_text = F.concat("header", "body", F.lit(template.end_turn))
    cumulative_length = F.sum(F.length(turn_text)).over(
        Window.partitionBy("conv_id", "branch_rank", "segment").orderBy("turn")
    )
    stop = (cumulative_length - len(template.end_turn)).cast("int")
    span = F.struct((stop - F.length("body")).alias("start"), stop.alias("stop"))
    is_trained = F.col("role").isin(*template.trained_roles)
    part = F.struct(
        "turn", turn_text.alias("text"), F.when(is_trained, span).alias("span")
    )
    segments = turns.withColumn("part", part).groupBy(*BRANCH_COLUMNS, "segment")
    return segments.agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        *BRANCH_COLUMNS,
        "segment",
        F.ceil(F.col("n_turns") / segment_turns).alias("n_segments"),
        F.array_join("parts.text", "").alias("formatted"),
        F.array_compact("parts.span").alias("loss_spans"),
    )
