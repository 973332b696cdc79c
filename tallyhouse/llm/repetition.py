"""Quality filters that reject repetitive documents.

Repetition coverage is the fraction of a text's characters inside a word n-gram or line that occurs
earlier in the same text. N-grams of all lengths are hashed from one prefix sum table. An n-gram can
only repeat if its prefix does, so each length prunes the candidate positions for the next.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, sizes_to_offsets, run_starts, totals
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.tasks import Columns, with_arrow_columns
from tallyhouse.llm.words import Words, bytes_isin

SYMBOLS = b"#*$%&|<>"
# Maximum coverage by n-gram length. The limits for n >= 5 are from Rae et al. (2021), table A1.
# The looser limits for n = 3 and 4 catch short repeats in texts where no longer n-gram repeats.
NGRAM_LIMITS = {3: 0.60, 4: 0.40, 5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filter. A value equal to its threshold passes."""

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    line_limit: float = 0.20
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    @property
    def coverage_limits(self) -> dict[str, float]:
        ngram_column_limits = {
            f"dup_{length}gram_coverage": limit
            for length, limit in sorted(self.ngram_limits.items())
        }
        return {"dup_line_coverage": self.line_limit, **ngram_column_limits}

    def fails_base(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def passes_coverage(self) -> Column:
        return reduce(
            and_, (F.col(name) <= limit for name, limit in self.coverage_limits.items())
        )


def evaluate_repetition(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document, without a shuffle.

    Words are split on ASCII whitespace and compared without normalization. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a window that occurs more than once, including its first occurrence;
    - ``dup_line_coverage`` and ``dup_<n>gram_coverage``: the fraction of ``word_chars`` inside second and
      later occurrences, counting characters in overlapping occurrences once;
    - ``base_failed``: too few words, or too many of them in repeated windows;
    - ``kept``: ``base_failed`` is false and no coverage exceeds its threshold.

    Each row is evaluated independently on its full text, so duplicate rows get identical results. A null
    or empty text has zero for every metric and fails the minimum word count.
    """
    schema = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in thresholds.coverage_limits),
    ]
    compute_metrics = partial(
        _compute_repetition_metrics,
        lengths=sorted({thresholds.window, *thresholds.ngram_limits}),
        window=thresholds.window,
    )
    with_metrics = with_arrow_columns(
        documents, compute_metrics, ", ".join(schema), sanitize_text()
    )
    base_failed = thresholds.fails_base()
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & thresholds.passes_coverage(),
        }
    )


def drop_repetitive(
    documents: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition`, with their original columns unchanged."""
    evaluated = evaluate_repetition(
        documents.select("text", F.struct("*").alias("row")), thresholds
    )
    return evaluated.filter("kept").select("row.*")


def _compute_repetition_metrics(
    texts: pa.Array, lengths: Sequence[int], window: int
) -> Columns:
    words, n_texts = Words(texts), len(texts)
    char_offsets = sizes_to_offsets(words.lengths)
    word_chars = np.diff(char_offsets[words.offsets])

    def compute_coverage(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        covered_chars = totals(
            words.owners[starts], char_offsets[stops] - char_offsets[starts], n_texts
        )
        return covered_chars / np.maximum(word_chars, 1)

    symbol_positions = np.flatnonzero(bytes_isin(words.data, SYMBOLS))
    line_starts, line_stops = _find_duplicate_lines(words)
    metrics = dict(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        n_dup_lines=np.bincount(words.owners[line_starts], minlength=n_texts),
        dup_line_coverage=compute_coverage(line_starts, line_stops),
    )
    positions = np.arange(len(words))
    for length in lengths:
        positions = positions[words.remaining[positions] >= length]
        codes = _factorize(
            words.ngram_hashes(positions, length)
            + words.owners[positions].astype(np.uint64)
        )
        metrics[f"dup_{length}gram_coverage"] = compute_coverage(
            *_clip_overlapping_spans(positions[_is_duplicate(codes)], length)
        )
        positions = positions[np.bincount(codes)[codes] > 1]
        if length == window:
            starts, stops = _clip_overlapping_spans(positions, length)
            metrics["n_repeat_words"] = totals(
                words.owners[starts], stops - starts, n_texts
            )
    return metrics


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop word indices of lines that duplicate an earlier line in the same text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    boundaries = np.sort(np.concatenate([words.text_offsets, newlines, newlines + 1]))
    word_offsets = np.searchsorted(words.starts, boundaries)
    lines = np.flatnonzero(np.diff(word_offsets))
    line_codes = (
        to_binary_array(words.data, boundaries)
        .take(lines)
        .dictionary_encode()
        .indices.to_numpy()
    )
    duplicates = lines[
        _is_duplicate(
            _factorize(words.owners[word_offsets[lines]] * len(lines) + line_codes)
        )
    ]
    return word_offsets[duplicates], word_offsets[duplicates + 1]


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, numbered in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return ~run_starts(np.maximum.accumulate(codes))


def _clip_overlapping_spans(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build spans of ``length`` from ascending ``starts``, clipping each at the start of the next."""
    stops = starts + length
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    return starts, stops
