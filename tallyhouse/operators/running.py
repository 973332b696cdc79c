"""Running aggregates over groups that are too large for one task.

A plain window sends all rows of a group to one task. To avoid that, each group is split into
consecutive blocks and each block is aggregated to one row. A window over those rows computes each
block's carry-in from the preceding or following blocks, which is added to the block's own window as
one extra row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` over the preceding rows, or the following rows if ``backwards``.

    The result is null when the window frame is empty. ``inclusive`` includes the current row.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    backwards: bool = False
    inclusive: bool = False

    def _frame(
        self, window: WindowSpec, order_by: Sequence[Column], inclusive: bool
    ) -> WindowSpec:
        return window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )

    def _directed(self, names: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.backwards else F.asc(name) for name in names]

    def across_blocks(self, name: str, keys: Sequence[str]) -> Column:
        frame = self._frame(
            Window.partitionBy(*keys), self._directed(["_block"]), inclusive=False
        )
        return self.aggregate(name).over(frame)

    def within_block(
        self, name: str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        sort_order = [F.desc("_carried"), *self._directed(order_by)]
        frame = self._frame(
            Window.partitionBy(*keys, "_block"), sort_order, self.inclusive
        )
        return self.aggregate(name).over(frame)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    **specs: RunningAggregate
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``block`` must be non-decreasing in the sort order, and should give few rows per block and few
    blocks per group, such as the date of a timestamp. Omit it if there is no suitable expression:
    block boundaries are then sampled, at the cost of materializing the rows once.
    """
    blocked_df = (
        _assign_sampled_blocks(df, [*keys, *order_by])
        if block is None
        else df.withColumn("_block", block)
    )
    values_df = blocked_df.withColumns(
        {name: spec.value for name, spec in specs.items()}
    )
    carry_in_df = (
        values_df.groupBy(*keys, "_block")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in specs.items()))
        .withColumns(
            {name: spec.across_blocks(name, keys) for name, spec in specs.items()}
        )
        .dropna(how="all", subset=list(specs))
    )
    return (
        values_df.withColumn("_carried", F.lit(False))
        .unionByName(
            carry_in_df.withColumn("_carried", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: spec.within_block(name, keys, order_by)
                for name, spec in specs.items()
            }
        )
        .filter(~F.col("_carried"))
        .drop("_block", "_carried")
    )


def _assign_sampled_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Sampled range boundaries are non-deterministic, so materialize the result to keep the blocks stable.
    blocked_df = df.repartitionByRange(*order_by).withColumn(
        "_block", F.spark_partition_id()
    )
    return materialize(blocked_df, "blocks")
