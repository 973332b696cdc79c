"""Deduplicate passages across a corpus using a sparse suffix array.

Only suffixes that start at minimisers are indexed. Each is initially keyed by its seed (its first few words).

1. Count seeds and drop suffixes whose seed is unique. Also drop suffixes that only repeat the
   previous one, since text with a short period has a minimiser in every period.
2. Sort the remaining suffixes in Spark and compare neighbours to extend each match to the right.
   Repeat, ordering by the preceding words, to extend it to the left.
3. Mark a window as repeated if both extensions reach its ends. Merge overlapping windows into passages.

Frequent seeds are salted to spread their suffixes over several buckets. The first occurrence of each
window in a salted bucket is then matched across buckets by hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    to_struct_array,
    totals,
)
from tallyhouse.llm.columns import document_order, sanitize_text
from tallyhouse.llm.scratch import CorpusScratch
from tallyhouse.llm.sparse_suffixes import (
    MATCHES_SCHEMA,
    SEEDS_SCHEMA,
    SUFFIXES_SCHEMA,
    WindowShape,
    find_seeds,
    match_suffixes,
    read_suffixes,
)
from tallyhouse.llm.tasks import Columns, map_groups, with_arrow_columns
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_by_name

MIN_WORDS = 50
SUFFIXES_PER_BUCKET = 256

# Composite document key. A single struct key would be cast in joins, causing an extra shuffle of the texts.
_DOCUMENT_KEYS = ["order", "variant"]
_CUTS_SCHEMA = """
    remainder string, n_repeated_words long, n_removed_words long, n_removed_chars long,
    removed_spans array<struct<start: long, stop: long>>
"""


def cut_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``min_words`` words that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared by hash, without normalisation. "Earlier" means
    in a document with a lower id, or at a lower offset in the same document. Whitespace following a
    removed span is also removed. Adds these columns:

    - ``n_repeated_words``: number of words in repeated sequences, including first occurrences;
    - ``n_removed_words`` and ``n_removed_chars``;
    - ``removed_spans``: ``start`` and ``stop`` of each removed span, in code points of the original text.

    All rows are returned. Null, empty and short texts are unchanged. Rows with a null id are ordered last.
    Rows with the same id and text are treated as one document and get the same result; different texts
    with the same id are ordered by hash.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words.")
    scratch = CorpusScratch(documents.sparkSession, "passages")
    window_shape = WindowShape(min_words)
    texts_df = documents.select(*_document_key_columns(), "text")
    seeds_df = scratch.store(
        with_arrow_columns(
            texts_df,
            partial(find_seeds, windows=window_shape),
            SEEDS_SCHEMA,
            sanitize_text(),
        ).drop("text")
    )
    runs_df = scratch.store(seeds_df.select(*_DOCUMENT_KEYS, F.inline("runs")))
    positions_df = scratch.store(
        _find_shared_seed_positions(seeds_df, suffixes_per_bucket)
    )
    scratch.release(seeds_df)

    candidates_df = texts_df.dropDuplicates(_DOCUMENT_KEYS).join(
        positions_df, _DOCUMENT_KEYS
    )
    with_suffixes_df = with_arrow_columns(
        candidates_df,
        partial(read_suffixes, windows=window_shape),
        SUFFIXES_SCHEMA,
        sanitize_text(),
        F.col("places"),
    )
    suffixes_df = with_suffixes_df.select(*_DOCUMENT_KEYS, F.inline("suffixes"))
    matches_df = scratch.store(
        map_groups(
            suffixes_df,
            "bucket",
            partial(match_suffixes, windows=window_shape),
            MATCHES_SCHEMA,
            "suffix",
        )
    )
    spans_df = union_by_name(
        [
            matches_df.filter("window IS NULL"),
            _match_across_buckets(matches_df),
            runs_df,
        ]
    )
    spans_agg = F.collect_list(F.struct("start", "stop", "is_copy")).alias("spans")
    document_spans_df = scratch.finish(spans_df.groupBy(_DOCUMENT_KEYS).agg(spans_agg))
    return _apply_cuts(documents, document_spans_df)


def drop_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate passages with :func:`cut_repeated_passages`, returning only the input columns.

    Updates ``n_chars`` if the column is present, and drops rows whose words were all removed.
    """
    other_columns = [name for name in documents.columns if name != "text"]
    packed_df = documents.select(
        "doc_id",
        "text",
        F.struct(*(documents[f"`{name}`"] for name in other_columns)).alias("others"),
    )
    has_removals = F.col("n_removed_words") > 0
    deduplicated_df = cut_repeated_passages(packed_df, min_words).filter(
        ~has_removals | F.col("text").rlike(r"\S")
    )
    columns = {name: F.col("others")[name] for name in other_columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(has_removals, length).otherwise(columns["n_chars"])
    return deduplicated_df.select(
        *(columns[name].alias(name) for name in documents.columns)
    )


def _document_key_columns() -> tuple[Column, Column]:
    return document_order().alias("order"), F.xxhash64("text").alias("variant")


def _find_shared_seed_positions(
    seeds_df: DataFrame, suffixes_per_bucket: int
) -> DataFrame:
    """Collect each document's positions of non-unique seeds into ``places``, assigning a bucket to each."""
    positions_df = seeds_df.select(*_DOCUMENT_KEYS, F.inline("seeds"))
    shared_seeds_df = positions_df.groupBy("seed").count().filter("count > 1")
    num_buckets = F.ceil(F.col("count") / suffixes_per_bucket)
    bucket = F.xxhash64(
        "seed", F.pmod(F.xxhash64(*_DOCUMENT_KEYS, "position"), num_buckets)
    )
    position_struct = F.struct(
        "position", bucket.alias("bucket"), (num_buckets > 1).alias("is_split")
    )
    by_document = lookup_join(
        positions_df, shared_seeds_df, "seed", how="inner"
    ).groupBy(_DOCUMENT_KEYS)
    return by_document.agg(F.collect_set(position_struct).alias("places"))


def _match_across_buckets(matches_df: DataFrame) -> DataFrame:
    """Match windows across the salted buckets of a frequent seed, using their first occurrence in each bucket."""
    windows_df = matches_df.filter("window IS NOT NULL").withColumn(
        "place", F.struct(*_DOCUMENT_KEYS, "start")
    )
    first_occurrences_df = windows_df.groupBy("seed", "window").agg(
        F.min("place").alias("first"), F.count("*").alias("buckets")
    )
    repeated_df = lookup_join(
        windows_df,
        first_occurrences_df.filter("buckets > 1"),
        "seed",
        "window",
        how="inner",
    )
    return repeated_df.select(
        "order",
        "variant",
        "start",
        "stop",
        (F.col("place") != F.col("first")).alias("is_copy"),
    )


def _apply_cuts(documents: DataFrame, document_spans_df: DataFrame) -> DataFrame:
    """Remove each document's duplicate ``spans``. Texts without spans are not sent to the Python worker."""
    joined_df = documents.select(
        *_document_key_columns(), F.struct("*").alias("row")
    ).join(document_spans_df, _DOCUMENT_KEYS, "left")
    has_spans = F.col("spans").isNotNull()
    deduplicated_df = with_arrow_columns(
        joined_df,
        _remove_spans,
        _CUTS_SCHEMA,
        F.when(has_spans, sanitize_text("row.text")).otherwise(""),
        F.col("spans"),
    )
    added_names = (
        "n_repeated_words",
        "n_removed_words",
        "n_removed_chars",
        "removed_spans",
    )
    added_columns = {name: F.col(name) for name in added_names}
    text = F.when(F.col("n_removed_words") > 0, F.col("remainder")).otherwise(
        F.col("row.text")
    )
    passthrough_columns = {
        name: F.col("row")[name]
        for name in documents.columns
        if name.lower() not in added_columns
    }
    return deduplicated_df.select(
        *(
            column.alias(name)
            for name, column in (
                passthrough_columns | {"text": text} | added_columns
            ).items()
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = Words(texts)
    num_rows = len(texts)
    flat_spans = spans.flatten()
    word_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, stops = (
        word_offsets + flat_spans.field(name).to_numpy() for name in ("start", "stop")
    )
    is_copy = np.asarray(flat_spans.field("is_copy"))
    repeat_starts, repeat_stops = merge_spans(starts, stops)
    starts, stops = merge_spans(starts[is_copy], stops[is_copy])
    row_indices = words.owners[starts]

    next_word_starts = np.append(words.starts, len(words.data))[stops]
    byte_spans = np.column_stack(
        [
            words.starts[starts],
            np.minimum(next_word_starts, words.text_offsets[row_indices + 1]),
        ]
    )
    segment_lengths = np.diff(byte_spans.ravel(), prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    output_offsets = words.text_offsets - sizes_to_offsets(
        totals(row_indices, segment_lengths[1::2], num_rows)
    )
    continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
    char_spans, text_char_offsets = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (byte_spans, words.text_offsets[row_indices])
    )
    return dict(
        remainder=to_binary_array(words.data[keep_mask], output_offsets).view(
            pa.large_string()
        ),
        n_repeated_words=totals(
            words.owners[repeat_starts], repeat_stops - repeat_starts, num_rows
        ),
        n_removed_words=totals(row_indices, stops - starts, num_rows),
        n_removed_chars=totals(
            row_indices, char_spans[:, 1] - char_spans[:, 0], num_rows
        ),
        removed_spans=to_list_array(
            row_indices,
            num_rows,
            to_struct_array(
                start=char_spans[:, 0] - text_char_offsets,
                stop=char_spans[:, 1] - text_char_offsets,
            ),
        ),
    )
