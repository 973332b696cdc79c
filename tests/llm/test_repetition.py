from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.queries import repetition_verdicts
from tallyhouse.llm.repetition import NGRAM_LIMITS, drop_repetitive, evaluate_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    documents,
    random_words,
    with_extra_columns,
    split_words,
)
from tests.support import assert_matches_reference_sql, collect_rows


def brute_force_metrics(text: str | None) -> dict:
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = dict(
        n_words=len(words), word_chars=word_chars, n_dup_lines=len(duplicate_lines)
    )
    metrics["n_symbols"] = sum(char in "#*$%&|<>" for char in text or "")
    metrics["dup_line_coverage"] = sum(
        len(word) for line in duplicate_lines for word in split_words(line)
    ) / max(word_chars, 1)
    for length in NGRAM_LIMITS:
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        first_positions, counts = dict(
            zip(reversed(ngrams), reversed(range(len(ngrams))))
        ), Counter(ngrams)
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if first_positions[ngram] < start
            for offset in range(length)
        }
        metrics[f"dup_{length}gram_coverage"] = sum(
            len(words[position]) for position in duplicate_positions
        ) / max(word_chars, 1)
        if length == 8:
            repeated_positions = {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
            metrics["n_repeat_words"] = len(repeated_positions)
    return metrics


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    separators = [" "] * 6 + ["\n", "\n", "\r\n", " \n\n", "\t"]
    texts = [
        "".join(
            word + rng.choice(separators) for word in random_words(n, n * 3, 2 + n % 7)
        )
        for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a|b <c> #$%&*",
        "same line\n" * 2,
        "same line",
        " ".join(random_words(0, 300_000, 30)),
    ]
    rows_by_id = collect_by_id(evaluate_repetition(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = brute_force_metrics(text)
        assert {name: rows_by_id[doc_id][name] for name in expected} == pytest.approx(
            expected
        )


def test_filter_flags_at_threshold_boundaries(spark):
    repeated_words = list("abcdefghijklmno")
    cases = {
        "19 words": (random_words(1, 19), True, False),
        "20 words": (random_words(1, 20), False, True),
        "30 of 100 words repeated": (
            repeated_words + random_words(2, 70) + repeated_words,
            False,
            True,
        ),
        "30 of 99 words repeated": (
            repeated_words + random_words(2, 69) + repeated_words,
            True,
            False,
        ),
        "stutter": (
            [word for word in random_words(3, 30) for _ in range(5)],
            False,
            False,
        ),
        "short lines again": (
            [f"{word}\n{'x' * 30}\n" for word in random_words(4, 20)],
            False,
            False,
        ),
    }
    rows_by_id = collect_by_id(
        evaluate_repetition(
            make_corpus(spark, (" ".join(words) for words, _, _ in cases.values()))
        )
    )
    actual_flags = {
        name: (rows_by_id[doc_id]["base_failed"], rows_by_id[doc_id]["kept"])
        for doc_id, name in enumerate(cases)
    }
    assert actual_flags == {
        name: (base_failed, is_kept)
        for name, (_, base_failed, is_kept) in cases.items()
    }


def test_filter_preserves_passing_rows_and_colliding_columns(spark):
    valid_text = " ".join(random_words(1, 40))
    input_df = with_extra_columns(
        documents(
            spark,
            [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")],
        ),
        "kept n_words row",
    )
    filtered_df = drop_repetitive(input_df)
    assert filtered_df.columns == input_df.columns
    assert collect_rows(filtered_df) == [
        (doc_id, valid_text, "kept", "n_words", "row") for doc_id in (None, 1, 1)
    ]
    assert (
        collect_rows(evaluate_repetition(input_df), "kept", "row")
        == [(False, "row")] * 2 + [(True, "row")] * 3
    )


def test_empty_table(spark):
    assert evaluate_repetition(make_corpus(spark, [])).count() == 0


def test_sample_matches_reference_sql(spark, sample):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_matches_reference_sql(
        repetition_verdicts(spark, sample).select(*columns), "repetition_counts", sample
    )


def test_high_quality_documents_pass_coverage_thresholds(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    high_quality_df = spark.read.parquet(f"{folder}/labels.parquet").filter(
        "quality = 1"
    )
    evaluated_df = (
        repetition_verdicts(spark, folder)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    kept_flags = [is_kept for (is_kept,) in collect_rows(evaluated_df, "kept")]
    assert sum(kept_flags) > 0.995 * len(kept_flags)
