"""Build the shingle sets of a corpus and prune them to the candidates for a similarity join.

Most documents have no near duplicate. They are pruned using a sample of their shingles, so full
sets are only counted and shuffled for the remaining documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from tallyhouse.llm.columns import text_digest, document_order, sanitize_text
from tallyhouse.llm.scratch import CorpusScratch
from tallyhouse.llm.tasks import Columns, with_arrow_columns
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import lookup_join

# Ratio of probes to the maximum number of unshared shingles a candidate can have. Affects cost, not results.
_PROBE_MARGIN = 1.4
_SHINGLE_SETS_SCHEMA = "size long, shingles array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard index of ``percent`` or more.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``words`` is one shingle.
    A text without words has no shingles and matches nothing. Shingles are compared by 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be 1 to 100 percent."
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of ``size`` and any similar set."""
        return _ceil_div(size * self.percent, 100)

    def least_overlap_with_larger(self, size: Column) -> Column:
        """Return the minimum overlap between a set of ``size`` and a similar set at least as large."""
        return _ceil_div(size * 2 * self.percent, 100 + self.percent)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set similar to one of ``size``, given at most ``overlap`` shared shingles."""
        return (
            F.call_function("div", overlap * (100 + self.percent), F.lit(self.percent))
            - size
        )


def fingerprint_distinct_texts(
    documents: DataFrame, similarity: SimilarityConfig, scratch: CorpusScratch
) -> DataFrame:
    """Return one row per distinct text, with its ``digest``, ``node`` id, shingle set ``size`` and ``probes``.

    Probes are the shingles in a fixed part of the hash range, so they are sampled consistently across
    texts. ``representative_id`` and ``order`` come from the first document with that text.
    """
    probe_fraction = min(1.0, _PROBE_MARGIN * max(100 - similarity.percent, 5) / 100)
    texts = documents.select(
        "doc_id", "text", text_digest(sanitize_text()).alias("digest")
    )
    with_probes = with_arrow_columns(
        texts,
        partial(_compute_shingle_sets, length=similarity.words, share=probe_fraction),
        _SHINGLE_SETS_SCHEMA,
        sanitize_text(),
    )
    distinct_texts = with_probes.groupBy("digest").agg(
        F.min("doc_id").alias("representative_id"),
        F.min(document_order()).alias("order"),
        F.first("size").alias("size"),
        F.first("shingles").alias("probes"),
    )
    return scratch.store(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )


def build_candidate_sets(
    documents: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: CorpusScratch,
) -> DataFrame:
    """Return the texts that share enough shingles with the rest of the corpus to be near-duplicate candidates.

    Each row has ``node``, ``size``, the shared ``shingles`` in ascending document frequency, and
    ``centrality``, the sum of those frequencies divided by ``size``.
    """
    distinct_texts = documents.select(
        "text", text_digest(sanitize_text()).alias("digest")
    ).dropDuplicates(["digest"])
    candidate_texts = distinct_texts.join(_prune_by_probes(texts, similarity), "digest")
    with_shingles = with_arrow_columns(
        candidate_texts,
        partial(_compute_shingle_sets, length=similarity.words),
        _SHINGLE_SETS_SCHEMA,
        sanitize_text(),
    )
    shingle_sets = scratch.store(with_shingles.select("node", "size", "shingles"))

    postings = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shingles_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle"))
    )["shingle"]
    sorted_sets = (
        lookup_join(postings, shared_shingles, "shingle", how="inner")
        .groupBy("node", "size")
        .agg(
            shingles_by_frequency.alias("shingles"),
            (F.sum("holders") / F.col("size")).alias("centrality"),
        )
    )
    candidates = scratch.store(
        sorted_sets.filter(
            F.size("shingles") >= similarity.least_overlap(F.col("size"))
        )
    )
    scratch.release(shingle_sets)
    return candidates


def _prune_by_probes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Filter out texts with too many unshared probes to reach the minimum overlap."""
    by_probe = texts.select("node", F.explode("probes").alias("probe")).groupBy("probe")
    unshared_probes = by_probe.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = texts.join(
        unshared_probes.groupBy("node").agg(F.count("*").alias("private")),
        "node",
        "left",
    )
    size = F.col("size")
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    return with_counts.filter(
        (size > 0) & (max_overlap >= similarity.least_overlap(size))
    ).select("digest", "node")


def _compute_shingle_sets(texts: pa.Array, length: int, share: float = 1.0) -> Columns:
    """Return each text's distinct shingle count and its shingles in the lowest ``share`` of the hash range."""
    words = Words(texts, fold_case=True)
    counts = np.where(words.counts > 0, np.maximum(words.counts - length + 1, 1), 0)
    positions = concat_ranges(words.offsets[:-1], counts)
    hashes = words.ngram_hashes(
        positions, np.minimum(words.remaining[positions], length)
    )
    for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_indices = words.owners[positions]
    is_first = run_starts(hashes) | run_starts(text_indices)
    is_sampled = is_first & (hashes <= np.uint64(min(int(share * 2**64), 2**64 - 1)))
    return dict(
        size=np.bincount(text_indices[is_first], minlength=len(texts)),
        shingles=to_list_array(
            text_indices[is_sampled], len(texts), hashes[is_sampled].view(np.int64)
        ),
    )


def _ceil_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value + (divisor - 1), F.lit(divisor))
