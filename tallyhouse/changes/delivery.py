"""Change log delivery metrics: duplicate, late and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import ENTRY_CHANGES
from tallyhouse.functions.dates import cast_to_date, minutes_between
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.scratch import tidy

LATE_THRESHOLD_MINUTES = 60


def compute_daily_delivery_stats(
    changes_df: DataFrame, late_minutes: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Count distinct, duplicate, late and out-of-order changes per arrival date."""
    received_at = F.col("received_at")
    delay = minutes_between(F.col("changed_at"), received_at)
    deduped_df = changes_df.groupBy(
        "change_id", "entry_id", "changed_at", "received_at"
    ).count()
    min_following_arrival = RunningAggregate(F.min, received_at, backwards=True)
    return (
        with_running_aggregates(
            deduped_df,
            ["entry_id"],
            ["changed_at", "change_id"],
            superseded_at=min_following_arrival,
        )
        .groupBy(cast_to_date(received_at).alias("received_on"))
        .agg(
            F.count("*").alias("change_count"),
            F.sum(F.col("count") - 1).alias("repeat_count"),
            F.count_if(delay >= late_minutes).alias("late_count"),
            F.count_if(F.col("superseded_at") < received_at).alias("overtaken_count"),
            F.max(delay).alias("max_delay_minutes"),
        )
    )


@tidy
def change_delivery_report(
    spark: SparkSession, source: str, late_minutes: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Report delivery latency, duplicates and out-of-order arrivals for expense changes.

    This shows how long incremental tables remain provisional. Returns one row per arrival date. A change is
    late if it took at least ``late_minutes`` to arrive, and out of order (``overtaken_count``) if a later
    change to the same expense arrived first. ``repeat_count`` counts deliveries beyond the first.
    """
    return compute_daily_delivery_stats(
        open_table_source(spark, source).read(ENTRY_CHANGES), late_minutes
    )
