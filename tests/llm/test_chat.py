"""Tests for chat formatting and branch selection. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import ChatTemplate, format_conversations
from tallyhouse.llm.reply_trees import to_reply_chains, select_top_branches
from tests.llm.support import collect_by_id, with_extra_columns
from tests.support import make_df, collect_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def parse_formatted_chats(formatted_df) -> dict:
    turns = TEMPLATE.parse(F.col("formatted"))
    loss_text = TEMPLATE.under_mask(F.col("formatted"), F.col("loss_spans"))
    rows = collect_by_id(
        formatted_df.withColumns(dict(turns=turns, trained=loss_text)), "conv_id"
    )
    return {
        conv_id: ([tuple(turn.values()) for turn in row["turns"]], row["trained"])
        for conv_id, row in rows.items()
    }


def test_formats_best_branch_with_loss_mask(spark):
    answers = [
        (1, 2, 1, "assistant", "No", 1.0),
        (1, 3, 1, "assistant", "Yes</s>🙂", 3.0),
    ]
    tree = [(1, 1, None, "user", "Hi", 0.0), *answers]
    input_df = with_extra_columns(
        make_df(spark, MESSAGES_SCHEMA, tree), "turn length ancestor leaf_id formatted"
    )
    (row,) = format_conversations(input_df).collect()
    assert (row.leaf_id, row.branch_score) == (3, 1.5)
    assert row.formatted == "<s><|user|>\nHi</s><|assistant|>\nYes<\\/s>🙂</s>"
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "Yes<\\/s>🙂"
    ]


def test_ranked_branches_match_brute_force(spark, as_if_large):
    rng, messages, expected = Random(4), [], []
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (2, 1), (30, 30), (40, 3), (70, 1)]
    ):
        parents = {0: None} | {
            msg_id: rng.randint(max(msg_id - max_parent_offset, 0), msg_id - 1)
            for msg_id in range(1, size)
        }
        scores = {msg_id: float(rng.randint(0, 2)) for msg_id in parents}
        messages += [
            (conv_id, msg_id, parents[msg_id], "user", "text", scores[msg_id])
            for msg_id in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, *step)
            for rank, path in enumerate(paths, 1)
            for step in enumerate(path)
        ]
    branches = select_top_branches(make_df(spark, MESSAGES_SCHEMA, messages), None)
    assert (
        collect_rows(branches, "conv_id", "branch_rank", "turn", "message_id")
        == expected
    )
    top_two = select_top_branches(make_df(spark, MESSAGES_SCHEMA, messages), 2)
    assert collect_rows(top_two, "conv_id", "branch_rank", "turn", "message_id") == [
        row for row in expected if row[1] <= 2
    ]


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        *[(1, 5, 99, "user", "orphan", None)] * 2,
        (1, 6, 5, "assistant", "draft", 1.0),
        (1, 6, 5, "assistant", "final", 2.0),
        (1, None, 6, "user", "no id", 9.0),
        *[
            (2, msg_id, parent_id, "user", "cycle", 1.0)
            for msg_id, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ],
        (None, 1, None, None, None, float("nan")),
    ]
    conversations = parse_formatted_chats(
        format_conversations(make_df(spark, MESSAGES_SCHEMA, messages))
    )
    assert conversations == {
        1: ([("user", "orphan"), ("assistant", "final")], "final"),
        None: ([("", "")], ""),
    }


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = Random(6)
    fragments = [
        *TEMPLATE.controls,
        *"<|>/s\\[]\n$",
        "\\\\",
        "INST",
        "assistant",
        "🙂",
        "\r",
        "$1",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    chats = {
        conv_id: [
            (rng.choice(["assistant", "user", random_text()]), random_text())
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    chats[-1] = [("assistant", "long </s>\\" * 200_000)]
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    conversations = parse_formatted_chats(
        format_conversations(to_reply_chains(make_df(spark, TURNS_SCHEMA, turns)))
    )
    loss_texts = {
        conv_id: "".join(text for role, text in chat if role == "assistant")
        for conv_id, chat in chats.items()
    }
    assert conversations == {
        conv_id: (chat, loss_texts[conv_id]) for conv_id, chat in chats.items()
    }


def test_splits_long_branches_into_segments_losslessly(spark, as_if_large):
    roles = ("user", "assistant")
    turns = [
        (size, turn, roles[turn % 2], f"<s>é{turn}")
        for size in (5, 6, 23)
        for turn in range(size)
    ]
    chains = to_reply_chains(make_df(spark, TURNS_SCHEMA, turns))
    segments = (
        format_conversations(chains, segment_turns=5)
        .orderBy("conv_id", "segment")
        .collect()
    )
    assert [(row.conv_id, row.segment, row.n_segments) for row in segments] == [
        (size, segment, count)
        for size, count in [(5, 1), (6, 2), (23, 5)]
        for segment in range(count)
    ]
    assert max(row.formatted.count(TEMPLATE.end_turn) for row in segments) == 5
    for unsegmented in format_conversations(chains).collect():
        conv_segments = [row for row in segments if row.conv_id == unsegmented.conv_id]
        assert "".join(row.formatted for row in conv_segments) == unsegmented.formatted
        loss_texts = [
            row.formatted[start:stop]
            for row in conv_segments
            for start, stop in row.loss_spans
        ]
        assert loss_texts == [
            f"<\\s>é{turn}" for turn in range(1, unsegmented.n_turns, 2)
        ]


def test_linear_conversations_preserve_all_rows(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 9000, "user", "d"),
        (1, 7, "user", "c"),
        (1, -3, None, None),
    ]
    input_df = with_extra_columns(
        make_df(spark, TURNS_SCHEMA, turns + [(1, 7, "assistant", "b")] * 2),
        "message_id _block",
    )
    chain = collect_rows(to_reply_chains(input_df), "message_id", "parent_id", "text")
    assert chain == [
        (1, None, None),
        (2, 1, "b"),
        (3, 2, "b"),
        (4, 3, "c"),
        (5, 4, "d"),
        (6, 5, "last"),
    ]


def test_empty_table(spark):
    assert (
        format_conversations(to_reply_chains(make_df(spark, TURNS_SCHEMA, []))).count()
        == 0
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(end_turn="\n")
