"""Assign records to shards by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key goes to the
highest-scoring shard. Scores are independent across shards, so adding a shard or raising its weight
only moves records into that shard, and retiring a shard only moves its own records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import RunningAggregate, with_running_aggregates

# A shard's slots are numbered in 2**_BLOCK_BITS independent blocks, so that no task holds a whole shard.
_BLOCK_BITS = 12
_FRACTION_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for ``key``. Keys are distributed in proportion to the shard weights.

    Retire a shard by setting its weight to 0. Keys are hashed as strings, so assignments are stable when
    the column changes from one integer type to another. Null is treated as a regular key.
    """
    if not weights or min(weights) < 0 or not max(weights) > 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be above 0."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        score = weight / -F.log((hash_bits + 0.5) / 2.0**_FRACTION_BITS)
        return F.struct(score.alias("amount"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    mixed_by: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous 0-based position within the shard.

    Records with the same key, including null, share a shard, and duplicate rows get different slots. Slots
    are ordered by a hash of the whole record, which gives a deterministic pseudorandom order and spreads
    a skewed key over many tasks. Pass a few identifying columns as ``mixed_by`` to avoid reading the
    others twice. Other columns are unchanged, and empty input gives empty output.
    """
    record = F.struct(
        *(
            records[f"`{name}`"]
            for name in records.columns
            if name.lower() not in ("shard", "slot")
        )
    )
    with_sort_keys = records.select(
        record.alias("record"),
        shard_for_key(F.col(key), weights).alias("shard"),
        F.xxhash64((F.struct(*mixed_by) if mixed_by else record).cast("string")).alias(
            "mix"
        ),
        F.xxhash64(record.cast("string")).alias("tie"),
    )
    preceding_count = RunningAggregate(F.sum, F.lit(1))
    block = F.shiftright("mix", 64 - _BLOCK_BITS)
    numbered = with_running_aggregates(
        with_sort_keys, ["shard"], ["mix", "tie"], block, slot=preceding_count
    )
    return numbered.select(
        "record.*", "shard", F.coalesce("slot", F.lit(0)).alias("slot")
    )


def find_moved_records(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records that change shard under the new weights, with ``old_shard`` and ``new_shard``."""
    shard_columns = dict(
        old_shard=shard_for_key(F.col(key), old_weights),
        new_shard=shard_for_key(F.col(key), new_weights),
    )
    return records.withColumns(shard_columns).filter("old_shard != new_shard")


def write_shards(
    records: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id"
) -> None:
    """Write the records as Parquet under ``folder/shard=<number>``. ``folder`` must not exist yet.

    Records are shuffled once, and a large shard is split across multiple tasks and files.
    """
    sharded = records.withColumn("shard", shard_for_key(F.col(key), weights))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
