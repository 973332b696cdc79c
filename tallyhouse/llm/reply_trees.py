"""Select the highest-scoring conversation branches from reply trees.

A message is a row of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Paths are traversed by pointer doubling with self-joins, so a thread of a thousand replies takes
ten joins up and ten down. Message text is joined last, and only for the selected paths.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.sources.scratch import Scratch

# Decimal sums are order-independent, so branches with equal scores tie exactly.
_SCORE_TYPE = "decimal(28,9)"
_TURNS_PER_BLOCK = 4096
# By default, Spark pushes a window rank limit below the shuffle for limits up to this value.
_RANK_PUSHDOWN_THRESHOLD = 1000
# Columns whose values are shared by all messages on a branch.
BRANCH_COLUMNS = ("conv_id", "branch_rank", "leaf_id", "branch_score", "n_turns")


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear conversations, given as ``conv_id``, ``turn``, ``role`` and ``text``, to messages.

    Each row's parent is the previous row. No row is dropped: ties on turn are broken by role and
    text, and null turns sort last. Other columns are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn")
    normalized_turns = turns.select("conv_id", turn, "role", "text")
    row_number = RunningAggregate(F.sum, F.lit(1), inclusive=True)
    block = F.floor(F.col("turn") / _TURNS_PER_BLOCK)
    numbered = with_running_aggregates(
        normalized_turns,
        ["conv_id"],
        ["turn", "role", "text"],
        block,
        message_id=row_number,
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id")
    return numbered.select(
        "conv_id", "message_id", parent_id, "role", "text", F.lit(0.0).alias("score")
    )


def select_top_branches(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``max_branches`` root-to-leaf paths (all if ``None``).

    Each row has ``conv_id``, its branch's ``branch_rank`` (1-based), ``leaf_id``, ``branch_score`` and ``n_turns``,
    and its own ``turn`` (0-based), ``message_id``, ``role`` and ``text``. A branch's score is the mean score
    of its messages. Ties go to the longer branch, then to the lower leaf id.

    Null and non-finite scores count as 0. A message whose parent is null or missing is a root. Rows
    with the same ids are deduplicated, keeping the one that sorts last by score, parent, role and
    text. Messages without a ``message_id``, and those in or below a cycle, are dropped. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    scratch = Scratch(messages.sparkSession, "replies")
    score = F.coalesce(
        F.col("score").try_cast(_SCORE_TYPE), F.lit(0).cast(_SCORE_TYPE)
    ).alias("score")
    versions = messages.filter("message_id IS NOT NULL").groupBy(
        "conv_id", "message_id"
    )
    deduplicated = versions.agg(
        F.max(F.struct(score, "parent_id", "role", "text")).alias("message")
    )
    messages = scratch.store(deduplicated.select("conv_id", "message_id", "message.*"))

    jump_tables = _build_jump_tables(messages, scratch)
    top_branches = _rank_branches(_score_branches(messages, jump_tables), max_branches)
    paths = top_branches.withColumns(
        {"message_id": F.col("leaf_id"), "turn": F.col("n_turns") - 1}
    )
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        # Materialize each step to keep the query plan small regardless of thread depth.
        previous_paths = paths
        paths = scratch.store(_add_ancestors(paths, jump_table, 2**level))
        scratch.release(previous_paths, jump_table)
    turns = lookup_join(
        paths,
        messages.select("conv_id", "message_id", "role", "text"),
        "conv_id",
        "message_id",
    )
    return scratch.finish(
        turns.select(*BRANCH_COLUMNS, "turn", "message_id", "role", "text")
    )


def _build_jump_tables(messages: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Build the jump tables, where table ``k`` maps each message to its ``ancestor`` 2**k steps up.

    ``length`` and ``total`` are the message count and score sum of the path below that ancestor. If the
    root is fewer than 2**k steps away, the ancestor is null and the message is omitted from later tables.
    """
    parents = messages.select(
        "conv_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("ancestor"),
    )
    jump_table = lookup_join(messages, parents, "conv_id", "parent_id").select(
        "conv_id",
        "message_id",
        "ancestor",
        F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total"),
    )
    jump_tables = []
    while True:
        jump_table = scratch.store(jump_table)
        jump_tables.append(jump_table)
        n_unresolved, n_rows = jump_table.agg(F.count("ancestor"), F.count("*")).first()
        # If no message reached a root in this step, all remaining messages are in or below a cycle.
        if n_unresolved in (0, n_rows):
            return jump_tables
        ancestor_jumps = _union_rooted_messages(jump_table, jump_tables[:-1]).toDF(
            "conv_id", "ancestor", "further", "more_length", "more_total"
        )
        jump_table = lookup_join(
            jump_table.filter("ancestor IS NOT NULL"),
            ancestor_jumps,
            "conv_id",
            "ancestor",
        ).select(
            "conv_id",
            "message_id",
            F.col("further").alias("ancestor"),
            (F.col("length") + F.col("more_length")).alias("length"),
            (F.col("total") + F.col("more_total")).cast("decimal(37,9)").alias("total"),
        )


def _union_rooted_messages(
    jump_table: DataFrame, earlier_tables: list[DataFrame]
) -> DataFrame:
    """Union a jump table with the messages that reached their root in an earlier table."""
    return reduce(
        DataFrame.union,
        (table.filter("ancestor IS NULL") for table in earlier_tables),
        jump_table,
    )


def _score_branches(messages: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    rooted_messages = _union_rooted_messages(
        jump_tables[-1].filter("ancestor IS NULL"), jump_tables[:-1]
    )
    parents = messages.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = lookup_join(
        rooted_messages, parents, "conv_id", "message_id", how="left_anti"
    )
    mean_score = F.round(F.col("total").cast("double") / F.col("length"), 12)
    return leaves.select("conv_id", "message_id", mean_score, "length").toDF(
        "conv_id", "leaf_id", "branch_score", "n_turns"
    )


def _rank_branches(branches: DataFrame, limit: int | None) -> DataFrame:
    """Return each conversation's top ``limit`` branches with their ``branch_rank``.

    Avoids sending all the leaves of a very large tree to a single task.
    """
    if limit is not None and limit <= _RANK_PUSHDOWN_THRESHOLD:
        rank_window = Window.partitionBy("conv_id").orderBy(
            F.desc("branch_score"), F.desc("n_turns"), "leaf_id"
        )
        ranked = branches.withColumn("branch_rank", F.row_number().over(rank_window))
    else:
        with_sort_keys = branches.withColumns(
            {"worse": -F.col("branch_score"), "shorter": -F.col("n_turns")}
        )
        row_number = RunningAggregate(F.sum, F.lit(1), inclusive=True)
        numbered = with_running_aggregates(
            with_sort_keys,
            ["conv_id"],
            ["worse", "shorter", "leaf_id"],
            place=row_number,
        )
        ranked = numbered.withColumn("branch_rank", F.col("place").cast("int"))
    return (
        ranked if limit is None else ranked.filter(F.col("branch_rank") <= limit)
    ).select(*BRANCH_COLUMNS)


def _add_ancestors(paths: DataFrame, jump_table: DataFrame, steps: int) -> DataFrame:
    """For each message already on a path, add its ancestor ``steps`` levels up, if it has one."""
    ancestors = jump_table.filter("ancestor IS NOT NULL").select(
        "conv_id", "message_id", "ancestor"
    )
    message = F.struct("message_id", "turn")
    ancestor = F.struct(
        F.col("ancestor").alias("message_id"), (F.col("turn") - steps).alias("turn")
    )
    path_entries = F.when(F.col("ancestor").isNull(), F.array(message)).otherwise(
        F.array(message, ancestor)
    )
    joined = lookup_join(paths, ancestors, "conv_id", "message_id")
    return joined.select(*BRANCH_COLUMNS, F.inline(path_entries))
