"""Compare generic operators with brute-force implementations on skewed data (one key has about half the rows)."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.bursts import bursts
from tallyhouse.operators.edits import SEGMENT_LENGTH, find_most_frequent_neighbours
from tallyhouse.operators.frequent import approx_frequent_values
from tallyhouse.operators.reshape import repeat_rows
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tests.support import make_df, sort_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEWED_KEYS = ["hot"] * 30 + [None, ""] + [f"key {i}" for i in range(30)]


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize(
    "block", ["place div 25", None], ids=["given blocks", "sampled blocks"]
)
def test_running_aggregates_span_block_boundaries(spark, dice, block):
    rows = [
        (dice.choice(SKEWED_KEYS), pos, dice.choice([None, *range(-5, 9)]))
        for pos in range(400)
    ]
    result_df = with_running_aggregates(
        make_df(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        block and F.expr(block),
        so_far=RunningAggregate(F.sum, F.col("value"), inclusive=True),
        lowest_later=RunningAggregate(F.min, F.col("value"), backwards=True),
    )

    def compute_expected_row(key, pos, value):
        partition = [
            (i, amount)
            for row_key, i, amount in rows
            if row_key == key and amount is not None
        ]
        prefix = [amount for i, amount in partition if i <= pos]
        suffix = [amount for i, amount in partition if i > pos]
        return (
            key,
            pos,
            value,
            sum(prefix) if prefix else None,
            min(suffix, default=None),
        )

    assert collect_rows(result_df) == sort_rows(
        compute_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("gap", [0, 7, 30])
def test_bursts_split_when_inactivity_exceeds_gap(spark, dice, gap):
    rows = [
        (
            dice.choice(SKEWED_KEYS),
            datetime(2025, 3, 8, 12) + timedelta(minutes=dice.randrange(3000)),
        )
        for _ in range(500)
    ]
    expected = []
    for key, timestamps in group_by_key(rows).items():
        sessions = []
        for ts in sorted(timestamps):
            if not sessions or ts - sessions[-1][-1] > timedelta(minutes=gap):
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]
    result_df = bursts(
        make_df(spark, "key string, time timestamp_ntz", rows),
        ["key"],
        "time",
        gap,
        rows=F.count("*"),
    )
    assert collect_rows(result_df) == sort_rows(expected)


def generate_single_edit_variants(text: str, alphabet: str) -> set[str]:
    splits = [(text[:pos], text[pos:]) for pos in range(len(text) + 1)]
    edits = {head + tail[1:] for head, tail in splits} | {
        head + tail[:2][::-1] + tail[2:] for head, tail in splits
    }
    edits |= {
        head + char + tail[offset:]
        for head, tail in splits
        for char in alphabet
        for offset in (0, 1)
    }
    return edits - {text}


def test_single_edit_neighbours_match_brute_force_for_short_and_long_strings(
    spark, dice
):
    alphabet = "ab 😀ｚ"
    texts = ["".join(dice.choices(alphabet, k=dice.randint(0, 5))) for _ in range(500)]
    counts = {text: dice.choice([1, 1, 2, 5, 10, 10, 25, 50]) for text in texts}
    for length in (SEGMENT_LENGTH - 1, SEGMENT_LENGTH, 2 * SEGMENT_LENGTH + 1):
        long_text = "".join(dice.choices(alphabet, k=length))
        variants = sorted(generate_single_edit_variants(long_text, "a"))
        two_edit_variants = [f"b{variant}" for variant in variants[::9]]
        counts |= dict.fromkeys(variants + two_edit_variants, 1) | {long_text: 5}
    expected = []
    for text, count in counts.items():
        neighbours = generate_single_edit_variants(text, alphabet) & counts.keys()
        if candidates := [
            (-counts[other], other)
            for other in neighbours
            if counts[other] >= 5 * count
        ]:
            expected.append((text, count, min(candidates)[1], -min(candidates)[0]))
    result_df = find_most_frequent_neighbours(
        make_df(spark, "text string, frequency bigint", counts.items()), 5
    )
    assert collect_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("order", ["sorted", "shuffled"])
def test_frequent_values_stay_within_error_bounds_when_long_tail_exceeds_sketch_size(
    spark, dice, order
):
    counts = Counter(
        {f"value {rank}": max(1, 6000 // rank) for rank in range(1, 20_000)}
    )
    values = [*counts.elements(), *[None] * 9000]
    if order == "shuffled":
        dice.shuffle(values)
    min_support = 0.01
    tolerance = 0.004
    total = counts.total()
    estimates = dict(
        approx_frequent_values(
            make_df(spark, "value string", zip(values)), "value", min_support, tolerance
        ).collect()
    )
    assert {
        value
        for value, count in counts.items()
        if count >= (min_support + tolerance) * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert counts[value] >= (min_support - tolerance) * total
        assert abs(estimate - counts[value]) <= tolerance * total


def test_rows_are_repeated_across_chunks(spark):
    counts = dict(none=0, one=1, full=10, more=25)
    repeated_df = repeat_rows(
        make_df(spark, "key string, copies bigint", counts.items()), "copies", chunk=10
    )
    assert Counter(key for (key,) in repeated_df.collect()) == Counter(counts)
