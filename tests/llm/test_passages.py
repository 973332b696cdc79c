from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.passages import cut_repeated_passages, drop_repeated_passages
from tallyhouse.llm.queries import repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    documents,
    random_words,
    with_extra_columns,
    split_words,
)
from tests.support import collect_rows


def assert_equals_brute_force(
    result_df, texts: dict[int, str | None], length: int
) -> None:
    """Assert that the result matches a brute-force scan of every ``length``-word window in every text."""
    words_by_id = {doc_id: split_words(text) for doc_id, text in sorted(texts.items())}
    windows_by_id = {
        doc_id: [
            " ".join(words[i : i + length]) for i in range(len(words) - length + 1)
        ]
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(window for windows in windows_by_id.values() for window in windows)
    seen = set()
    rows = collect_by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id, windows in windows_by_id.items():
        removed, repeated = set(), set()
        for start, window in enumerate(windows):
            removed.update(range(start, start + length * (window in seen)))
            repeated.update(range(start, start + length * (counts[window] > 1)))
            seen.add(window)
        row, text = rows[doc_id], texts[doc_id]
        assert (row["n_removed_words"], row["n_repeated_words"]) == (
            len(removed),
            len(repeated),
        )
        assert split_words(row["text"]) == [
            word
            for position, word in enumerate(words_by_id[doc_id])
            if position not in removed
        ]
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["stop"] :]
        assert row["text"] == text
        assert row["n_removed_chars"] == len(texts[doc_id] or "") - len(text or "")


@pytest.mark.parametrize(
    "length, vocabulary, bucket_suffixes",
    [(50, 1000, 256), (50, 1000, 2), (12, 2, 5), (2, 40, 3)],
)
def test_passage_deduplication_matches_brute_force(
    spark, as_if_large, length, vocabulary, bucket_suffixes
):
    rng = Random(length)
    shared_words = random_words(0, 400, vocabulary)

    def generate_text() -> str:
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(len(shared_words))
            words += random_words(rng.random(), rng.randint(0, 30), vocabulary)
            words += shared_words[
                start : start + length + rng.choice([-20, -1, -1, 0, 0, 1, 30])
            ]
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    texts = [generate_text() for _ in range(60)] + EDGE_CASE_TEXTS * 2
    result_df = cut_repeated_passages(
        make_corpus(spark, texts), length, bucket_suffixes
    )
    assert_equals_brute_force(result_df, dict(enumerate(texts)), length)


def test_fifty_word_threshold_applies_to_very_long_texts(spark):
    long_doc_words = random_words(1, 250_000)
    texts = [
        " ".join(words)
        for words in (
            long_doc_words,
            ["x", *long_doc_words[-50:], "y"],
            ["x", *long_doc_words[1000:1049], "y"],
        )
    ]
    texts.append("tick tock " * 1_000_000)
    result_df = cut_repeated_passages(make_corpus(spark, texts))
    assert collect_rows(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "x y"),
        (2, texts[2]),
        (3, "tick tock "),
    ]


def test_periodic_texts_match_brute_force(spark):
    rng = Random(9)
    cycles = [
        random_words(period, period) * (150 // period)
        for period in (1, 2, 3, 7, 20, 34, 35, 36, 60)
    ]
    texts = [
        random_words(rng.random(), 3) + cycle[rng.randrange(9) : end]
        for cycle in cycles
        for end in (52, 70, 150)
    ]
    texts = [
        " ".join(words * rng.choice([1, 2])) for words in rng.sample(texts, len(texts))
    ]
    assert_equals_brute_force(
        cut_repeated_passages(make_corpus(spark, texts)), dict(enumerate(texts)), 50
    )


def test_filter_handles_null_or_duplicate_ids_and_column_name_collisions(spark):
    passage = " ".join(random_words(1, 60))
    rows = [(1, passage), (1, passage), (2, passage), (3, f"own {passage}")]
    rows += [(None, f"{passage} last"), (4, None), (5, "")]
    input_df = with_extra_columns(
        documents(spark, rows), "document row spans n_removed_words others remainder"
    )
    input_df = input_df.withColumn("n_chars", F.length("text").cast("long"))
    deduplicated_df = drop_repeated_passages(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    unchanged_row = (1, passage, len(passage))
    expected = [
        (None, "last", 4),
        unchanged_row,
        unchanged_row,
        (3, "own ", 4),
        (4, None, None),
        (5, "", 0),
    ]
    assert collect_rows(deduplicated_df, "doc_id", "text", "n_chars") == expected
    assert set(collect_rows(deduplicated_df, "spans", "n_removed_words")) == {
        ("spans", "n_removed_words")
    }


def test_empty_table(spark):
    assert cut_repeated_passages(make_corpus(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    assert_equals_brute_force(
        repeated_passages(spark, sample), dict(zip(table["doc_id"], table["text"])), 50
    )
