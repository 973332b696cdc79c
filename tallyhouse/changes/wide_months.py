"""Incrementally load new expenses into the wide table, overwriting only the affected month partitions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import WIDE
from tallyhouse.functions import money
from tallyhouse.functions.dates import month_number, timestamp_ntz_lit
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.progress import StagedUpdate
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import (
    Warehouse,
    partition_filter,
    collect_partition_values,
    with_audit_columns,
)

LAST_FULL_REFRESH = datetime(2025, 11, 1)


def _recorded_since(since: datetime) -> Column:
    return F.col("entry_created_at").isNotNull() & (
        F.col("entry_created_at") >= timestamp_ntz_lit(since)
    )


def _in_affected_months(entries_df: DataFrame) -> Column:
    """Build a filter for activities in the months (at most 1,200) when the expenses were created or edited."""
    timestamps_df = entries_df.select(
        F.explode(F.array("entry_created_at", "entry_updated_at")).alias("time")
    )
    (months,) = timestamps_df.agg(F.collect_set(month_number("time"))).first()
    return month_number("activity_created_at").isin(months)


def refresh_recent_entries(
    silver: Silver, warehouse: Warehouse, since: datetime
) -> None:
    """Load the expenses created at or after ``since`` into the wide table.

    All existing rows for that period are replaced, including those in partitions that an expense has been
    moved or deleted from, so the refresh is idempotent. If the wide table does not exist yet, it is first
    built from the earlier expenses.
    """
    is_recent = _recorded_since(since)
    if not warehouse.is_complete(WIDE):
        historical_df = silver.entries.filter(~is_recent)
        warehouse.replace(WIDE, silver.widened(historical_df))
    with Scratch(warehouse.spark, "recent") as scratch, StagedUpdate(
        warehouse, WIDE.name, [WIDE]
    ) as update:
        entries_df = scratch.store(silver.entries.filter(is_recent))
        incoming_df = scratch.store(
            silver.widened(entries_df, _in_affected_months(entries_df))
        )
        existing_df = warehouse.read(WIDE, audit=True)
        months = collect_partition_values(
            WIDE,
            incoming_df.select("year_month").union(
                existing_df.filter(is_recent).select("year_month")
            ),
        )
        unchanged_df = existing_df.filter(partition_filter(WIDE, months) & ~is_recent)
        empty_months = months - collect_partition_values(
            WIDE,
            update.stage(
                WIDE, unchanged_df.unionByName(with_audit_columns(incoming_df))
            ),
        )
    for month in empty_months:
        warehouse.empty_partition(WIDE, month)


def refresh_wide_months(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = LAST_FULL_REFRESH,
) -> DataFrame:
    """Load late and backdated expenses into the wide table and report row counts and refresh status per month.

    Expenses created at or after ``since`` are loaded, overwriting only the month partitions they belong to now
    or belonged to before; ``rewritten`` flags only the former. If ``target`` has no wide table, it is first
    built from the earlier expenses. The job is idempotent.
    """
    warehouse = Warehouse.for_output(spark, target)
    refresh_recent_entries(Silver(spark, source), warehouse, since)
    return (
        warehouse.read(WIDE)
        .groupBy("year_month")
        .agg(
            F.count("*").alias("row_count"),
            money.total("price").alias("total_price"),
            F.count_if(_recorded_since(since)).alias("added_rows"),
        )
        .withColumn("rewritten", F.col("added_rows") > 0)
    )
