"""Detect anomalies in daily row counts, which row-level rules cannot catch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import SILVER_ACTIVITIES, SILVER_ENTRIES
from tallyhouse.functions.dates import cast_to_date
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.silver.tables import Silver

# Maximum and minimum number of prior non-empty days, on the same weekday, that form a day's baseline.
COMPARED_WEEKS, MIN_WEEKS = 4, 3
VOLUME_TOLERANCE_FACTOR = 2


def check_daily_volumes(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return ``row_count``, the weekday baseline ``usual_count`` and a ``status`` per ``table_name`` and ``date``.

    The windows run over daily aggregates, which two-digit years limit to 36,525 rows per table.
    """
    day = F.col("date")
    row_count = F.col("row_count")
    baseline = F.col("usual_count")
    daily_counts = df.filter(day.isNotNull()).groupBy("table_name", "date").count()
    end_date = (
        F.lit(as_of)
        if as_of
        else F.max(F.when(day <= F.current_date(), day)).over(Window.partitionBy())
    )
    next_observed_date = F.lead(day).over(Window.partitionBy("table_name").orderBy(day))
    gap_fill_dates = F.sequence(
        day, F.greatest(day, F.least(next_observed_date - 1, F.coalesce("end", day)))
    )
    weekday_window = Window.partitionBy("table_name", F.dayofweek(day)).orderBy(day)
    recent_counts = F.collect_list("count").over(
        weekday_window.rowsBetween(1 - COMPARED_WEEKS, 0)
    )
    has_rows = F.col("days_later") == 0
    prior_weeks_window = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_counts = F.last(F.when(has_rows, F.col("latest")), ignorenulls=True).over(
        prior_weeks_window
    )
    num_weeks = F.array_size("earlier")
    median_low, median_high = (
        F.get("earlier", (n / 2).cast("int")) for n in (num_weeks - 1, num_weeks)
    )
    status = (
        F.when(F.coalesce(day > F.col("end"), F.lit(True)), "future")
        .when(baseline.isNull(), "no_history")
        .when(row_count == 0, "missing")
        .when(row_count * VOLUME_TOLERANCE_FACTOR < baseline, "low")
        .when(row_count > baseline * VOLUME_TOLERANCE_FACTOR, "high")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn("end", end_date)
        .withColumns({"days": gap_fill_dates, "latest": F.sort_array(recent_counts)})
        .select(
            "table_name",
            "count",
            "end",
            "latest",
            F.posexplode("days").alias("days_later", "date"),
        )
        .withColumns(
            {
                "row_count": F.when(has_rows, F.col("count")).otherwise(0),
                "earlier": prior_counts,
            }
        )
        .withColumn(
            "usual_count",
            F.when(num_weeks >= MIN_WEEKS, (median_low + median_high) / 2),
        )
        .select("table_name", day, row_count, baseline, status.alias("status"))
    )


def daily_volume_check(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compare daily counts of new expenses and activities with a baseline to catch missing or duplicated exports.

    Returns one row per table and creation date, from the table's first date through ``as_of``, which defaults
    to the latest date up to today on which either table has rows. Later dates with rows are marked ``future``.

    The baseline is the median of the previous four non-empty days on the same weekday, regardless of age. With
    fewer than three, the status is ``no_history``. Otherwise a day is ``missing`` if it has no rows, ``low``
    below half the baseline, and ``high`` above twice the baseline.
    """
    silver = Silver(spark, source)
    timestamp_columns = {
        SILVER_ENTRIES: "entry_created_at",
        SILVER_ACTIVITIES: "activity_created_at",
    }
    date_dfs = (
        silver.rows(table).select(
            F.lit(table.name).alias("table_name"), cast_to_date(column).alias("date")
        )
        for table, column in timestamp_columns.items()
    )
    return check_daily_volumes(union_by_name(date_dfs), as_of)
