"""Find and remove training documents that contain benchmark text.

Each task splits its documents into shards and builds a word-level suffix array for each shard. Every
suffix of every benchmark item is then looked up by binary search, extending the match one word at a
time until no document matches. The benchmark is broadcast, so the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    to_struct_array,
)
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.suffix_arrays import SuffixArray
from tallyhouse.llm.tasks import Columns, with_arrow_columns
from tallyhouse.llm.words import WHITESPACE_AND_PUNCTUATION, Words
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.sources.scratch import Scratch

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Benchmark items as one dictionary-encoded word sequence, with the suffixes that start a match window."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Self:
        words = _words(items["text"].combine_chunks())
        is_first_word = run_starts(words.owners)
        starts = np.flatnonzero((words.remaining >= window) | is_first_word)
        suffixes = (
            starts,
            words.owners[starts],
            words.within_text(starts),
            words.remaining[starts],
        )
        return cls(
            items["item_id"].combine_chunks(), words.vocabulary, words.codes, *suffixes
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches in ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and characters from all other scripts, with A to Z lowercased.
    A document matches an item if it contains ``window`` consecutive words of that item, or all words of a
    shorter item. Positions are zero-based word offsets. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by any match;
    - ``matches``: the longest verbatim match for each matched item (the earliest in case of a tie),
      as ``item_id``, its ``start`` in the document, its ``item_start`` and its ``n_words``;
    - ``contaminated``: whether the document has any match.

    A null or empty text has no words, and such an item matches nothing. Duplicate documents get identical
    results, duplicate items count once, and null is treated as a regular item id.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item. With multiple blocks,
    the corpus is scanned and written once per block.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    matches_type = f"array<struct<item_id: {id_type}, start: long, item_start: long, n_words: long>>"
    spans_type = "array<struct<start: long, stop: long>>"
    schema = f"n_words long, new_matches {matches_type}, new_hits {spans_type}"
    empty_columns = dict(
        matches=F.array().cast(matches_type), hits=F.array().cast(spans_type)
    )
    rows = documents.select(F.struct("*").alias("row")).withColumns(empty_columns)
    scratch = Scratch(documents.sparkSession, "contamination")
    previous_checkpoint = None
    for items, is_last in _iter_benchmark_blocks(benchmark, block_bytes):
        block = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock.of(items, window)
        )
        search = partial(_search_shard, block=block, window=window)
        annotated = with_arrow_columns(
            rows, search, schema, sanitize_text("row.text"), chunk_bytes=shard_bytes
        )
        rows = annotated.select(
            "row",
            "n_words",
            *(F.concat(name, f"new_{name}").alias(name) for name in empty_columns),
        )
        if not is_last:
            rows = scratch.store(rows)
            scratch.release(previous_checkpoint)
            block.destroy()
            previous_checkpoint = rows
    result_columns = dict(
        n_words=F.col("n_words"),
        n_hit=_count_covered_positions(F.col("hits")),
        matches=F.sort_array("matches"),
        contaminated=F.size("hits") > 0,
    )
    passthrough_columns = {
        name: F.col("row")[name]
        for name in documents.columns
        if name.lower() not in result_columns
    }
    return rows.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | result_columns).items()
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input columns."""
    annotated = find_contamination(
        documents.select("text", F.struct("*").alias("whole")), benchmark, window
    )
    return annotated.filter(~F.col("contaminated")).select("whole.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield ``(block, is_last)`` for size-bounded blocks of distinct items. Always yields at least one block."""
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items.toArrow(), True
        return
    with_offsets = with_running_aggregates(
        items, [], ["item_id", "text"], before=RunningAggregate(F.sum, item_bytes)
    )
    block = F.floor(F.coalesce("before", F.lit(0)) / block_bytes)
    with Scratch(benchmark.sparkSession, "benchmark") as scratch:
        with_blocks, last_block_id = scratch.store_and_measure(
            with_offsets.withColumn("block", block), F.max("block")
        )
        for block_id in range(last_block_id + 1):
            yield with_blocks.filter(F.col("block") == block_id).select(
                "item_id", "text"
            ).toArrow(), block_id == last_block_id


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        count = acc["count"] + max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(count.alias("count"), max_stop.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(spans),
        F.struct(zero.alias("count"), zero.alias("reach")),
        add_span,
    )["count"]


def _words(texts: pa.Array) -> Words:
    return Words(texts, WHITESPACE_AND_PUNCTUATION, fold_case=True)


def _search_shard(texts: pa.Array, block: Broadcast, window: int) -> Columns:
    words = _words(texts)
    num_docs = len(texts)
    benchmark = block.value
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    suffix_array = SuffixArray(
        np.insert(
            words.codes, words.offsets[1:], len(words.vocabulary) + np.arange(num_docs)
        )
    )
    symbols = (
        pc.index_in(benchmark.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[benchmark.codes]
    )
    positions, suffixes, lengths = _find_longest_matches(
        suffix_array, benchmark, symbols, window
    )

    doc_starts = words.offsets[:-1] + np.arange(num_docs)
    doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1
    doc_item_keys = doc_indices * len(benchmark.item_ids) + benchmark.items[suffixes]
    order = np.lexsort((positions, -lengths, doc_item_keys))
    best = order[run_starts(doc_item_keys[order])]
    matches = to_struct_array(
        item_id=benchmark.item_ids.take(benchmark.items[suffixes[best]]),
        start=positions[best] - doc_starts[doc_indices[best]],
        item_start=benchmark.item_starts[suffixes[best]],
        n_words=lengths[best],
    )
    starts, stops = merge_spans(positions, positions + lengths)
    hit_docs = np.searchsorted(doc_starts, starts, side="right") - 1
    hits = to_struct_array(
        start=starts - doc_starts[hit_docs], stop=stops - doc_starts[hit_docs]
    )
    return dict(
        n_words=words.counts,
        new_matches=to_list_array(doc_indices[best], num_docs, matches),
        new_hits=to_list_array(hit_docs, num_docs, hits),
    )


def _find_longest_matches(
    suffix_array: SuffixArray,
    benchmark: _BenchmarkBlock,
    symbols: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each position where an item's window matches, the item's longest matching suffix, and the match length."""
    min_lengths = np.minimum(benchmark.lengths, window)
    low = np.zeros_like(min_lengths)
    depth = np.zeros_like(min_lengths)
    high = np.full_like(min_lengths, len(suffix_array.order))

    def extend_matches(suffixes: np.ndarray, max_depth: np.ndarray) -> np.ndarray:
        """Match one more word of each suffix below its ``max_depth``, and return those that still match."""
        active = suffixes[depth[suffixes] < max_depth[suffixes]]
        next_symbols = symbols[benchmark.starts[active] + depth[active]]
        low[active], high[active] = suffix_array.narrow(
            low[active], high[active], depth[active], next_symbols
        )
        depth[active] += 1
        return active[low[active] < high[active]]

    candidates = np.arange(len(min_lengths))
    while len(candidates):
        candidates = extend_matches(candidates, min_lengths)

    # Repeated windows within an item share one output row per match position.
    matching = np.flatnonzero(low < high)
    window_keys = benchmark.items[matching] * len(suffix_array.order) + low[matching]
    _, first_indices, window_ids = np.unique(
        window_keys, return_index=True, return_inverse=True
    )
    sizes = (high - low)[matching[first_indices]]
    positions = suffix_array.order[concat_ranges(low[matching[first_indices]], sizes)]
    row_offsets = np.zeros_like(min_lengths)
    row_offsets[matching] = sizes_to_offsets(sizes)[window_ids] - low[matching]
    best_suffixes = np.zeros_like(positions)
    lengths = np.zeros_like(positions)
    while len(matching):
        first_rows, first_indices = np.unique(
            row_offsets[matching] + low[matching], return_index=True
        )
        representatives = matching[first_indices]
        sizes = high[representatives] - low[representatives]
        rows = concat_ranges(first_rows, sizes)
        best_suffixes[rows], lengths[rows] = np.repeat(
            representatives, sizes
        ), np.repeat(depth[representatives], sizes)
        matching = extend_matches(matching, benchmark.lengths)
    return positions, best_suffixes, lengths
