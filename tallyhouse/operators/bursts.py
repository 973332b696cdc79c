"""Group ordered rows into runs (gaps and islands) and sessionize timestamped rows into bursts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import minute_number, minutes_between


def with_run_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    continues_run: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add a ``run`` number per key. A row starts a new run unless ``continues_run`` is true for it.

    All rows of a key are processed in one task, so pre-aggregate them to a bounded grain, such as days.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    return (
        rows.withColumn("_opens_run", ~F.coalesce(continues_run(window), F.lit(False)))
        .withColumn("run", F.count_if("_opens_run").over(window))
        .drop("_opens_run")
    )


def bursts(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_minutes: int,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key and burst, with ``first_at``, ``last_at`` and the given additive ``aggregates``.

    A gap longer than ``gap_minutes`` starts a new burst. Timestamps must be whole minutes. Rows in the
    same gap-sized time bucket always share a burst, so they are pre-aggregated before the shuffle. This
    bounds each key's window to one row per bucket: 17,520 a year with a 30-minute gap.
    """
    buckets = rows.groupBy(
        *keys, F.floor(minute_number(F.col(time_col)) / max(gap_minutes, 1))
    ).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )

    def is_within_gap(window: WindowSpec) -> Column:
        return (
            minutes_between(F.lag("last_at").over(window), F.col("first_at"))
            <= gap_minutes
        )

    return (
        with_run_number(buckets, keys, "first_at", is_within_gap)
        .groupBy(*keys, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .drop("run")
    )
