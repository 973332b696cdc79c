"""Prefilter rows to duplicate candidates using a Bloom filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. It is independent of table size, so the filter is safe to broadcast.
BLOOM_FILTER_WORDS = 2**19


def possible_repeats(
    rows: DataFrame, columns: Sequence[str], words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows that are duplicates on ``columns`` (nulls compare equal), plus some false positives.

    Only hashes are shuffled. Each duplicate hash sets a bit in the filter, so a collision can only cause a
    false positive. ``rows`` is read twice and should be materialized.
    """

    def get_bit_position(hash_col: Column) -> tuple[Column, Column]:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(words)), F.pmod(
            hash_col, F.lit(64)
        ).cast("int")

    row_hash = F.xxhash64(*columns)
    duplicate_hashes = (
        rows.groupBy(row_hash.alias("_hash")).count().filter(F.col("count") > 1)
    )
    word, bit = get_bit_position(F.col("_hash"))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bloom_filter = duplicate_hashes.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word, bit = get_bit_position(row_hash)
    return rows.join(
        F.broadcast(bloom_filter),
        (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1),
        "left_semi",
    )
