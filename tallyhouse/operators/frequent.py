"""Find the most frequent values (heavy hitters) of a long-tailed column without shuffling the tail."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import Scratch

# Per-task sketches are merged in this many groups, so that no single task has to merge all of them.
MERGE_GROUPS = 256
# With n counters, a sketch's error for any value, including omitted ones, is at most 7 / n of its row count.
_ERROR_FACTOR = 7


def approx_frequent_values(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return the values that make up at least ``share`` of the non-null rows, with their ``estimated_frequency``.

    The error is at most ``tolerance`` times the non-null count, regardless of input order.
    Every value above ``share + tolerance`` is therefore reported, and none below ``share - tolerance``.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must be positive and less than the share.")
    num_counters = math.ceil(_ERROR_FACTOR / tolerance)
    sketches = (
        df.filter(F.col(column).isNotNull())
        .select(
            column, F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")
        )
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k(`{column}`, {num_counters}, {num_counters})").alias(
                "leaders"
            ),
            F.count("*").alias("seen"),
        )
    )
    sketches, total_rows = Scratch(df.sparkSession, "sketches").store_and_measure(
        sketches, F.zeroifnull(F.sum("seen"))
    )
    return (
        sketches.select(F.inline("leaders"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimated_frequency"))
        .filter(F.col("estimated_frequency") >= share * total_rows)
    )
