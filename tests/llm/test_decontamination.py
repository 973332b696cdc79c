import re
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_overlap
from tallyhouse.llm.suffix_arrays import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_corpus,
    documents,
    random_words,
    with_extra_columns,
)
from tests.support import assert_matches_reference_sql, make_df, collect_rows


def make_benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlaps(
    text: str | None, items: list[str | None]
) -> tuple[int, list[tuple]]:
    words = terms(text)
    matched_positions = set()
    longest_matches = {}
    for item_id, item in enumerate(map(terms, items)):
        for start, item_start in np.ndindex(len(words), len(item)):
            pairs = list(zip(words[start:], item[item_start:]))
            length = next(
                (
                    offset
                    for offset, (doc_word, item_word) in enumerate(pairs)
                    if doc_word != item_word
                ),
                len(pairs),
            )
            if length >= min(10, len(item)):
                matched_positions.update(range(start, start + length))
                longest_matches[item_id] = min(
                    longest_matches.get(item_id, (0, 0)), (-length, start)
                )
    return len(matched_positions), [
        (item_id, start, -length)
        for item_id, (length, start) in longest_matches.items()
    ]


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (300, 400)])
def test_overlaps_match_brute_force(spark, shard_bytes, block_bytes):
    rng = Random(3)

    def random_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [random_text(length) for length in (7, 9, 10, 11, 25, 25, 40)] + [
        None,
        "",
        "?!",
        "ONE",
        "a " * 30,
    ]
    texts = (
        [random_text(length) for length in range(0, 90, 3)]
        + EDGE_CASE_TEXTS
        + [items[5], items[6][:40], items[6][40:]]
    )
    tables = make_corpus(spark, texts), make_benchmark(spark, enumerate(items))
    results = collect_by_id(find_contamination(*tables, 10, shard_bytes, block_bytes))
    for doc_id, random_text in enumerate(texts):
        row = results[doc_id]
        matches = [
            (match["item_id"], match["start"], match["n_words"])
            for match in row["matches"]
        ]
        assert (row["n_hit"], matches) == brute_force_overlaps(random_text, items)
        assert (row["n_words"], row["contaminated"]) == (
            len(terms(random_text)),
            bool(matches),
        )
        for item_id, start, item_start, length in (
            match.values() for match in row["matches"]
        ):
            assert (
                terms(random_text)[start : start + length]
                == terms(items[item_id])[item_start : item_start + length]
            )


def test_filter_handles_long_texts_edge_cases_and_column_name_collisions(spark):
    item = random_words(1, 30)
    nine_word_overlap = " ".join(item[5:14])
    ten_word_overlap = " ".join(random_words(2, 400_000) + item[5:15])
    rows = [
        (1, nine_word_overlap),
        (1, nine_word_overlap),
        (None, nine_word_overlap),
        (2, None),
        (3, ten_word_overlap),
        (4, "Short, item!"),
    ]
    input_df = with_extra_columns(
        documents(spark, rows), "row whole hits matches contaminated"
    )
    benchmark_df = make_benchmark(
        spark, [(1, " ".join(item)), (1, " ".join(item)), (None, "short item")]
    )
    filtered_df = drop_contaminated(
        input_df, with_extra_columns(benchmark_df, "block before")
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_rows(filtered_df, "doc_id", "text") == [
        (None, nine_word_overlap),
        (1, nine_word_overlap),
        (1, nine_word_overlap),
        (2, None),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    result_df = find_contamination(
        make_corpus(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert collect_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        benchmark_overlap(spark, sample).drop("matches"), "benchmark_hits", sample
    )


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffix_array_is_sorted(alphabet):
    symbols = [*Random(alphabet).choices(range(alphabet), k=500), 999]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(501), key=lambda start: symbols[start:]
    )
