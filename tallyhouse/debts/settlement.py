"""Compute a small set of transfers that settles all debts within each circle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import TOTAL_TYPE
from tallyhouse.debts.shares import (
    explode_members,
    compute_net_debts,
    compute_net_positions,
)
from tallyhouse.graphs.components import connected_components
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.sources.scratch import materialize, tidy


def compute_transfers(balances: DataFrame) -> DataFrame:
    """Compute settlement transfers from rows of ``username``, ``circle_id`` and ``net_balance``.

    Debtors and creditors are matched greedily, largest balance first. To avoid iterating, running sums map
    each balance to an interval. Both sides span the same total, and each transfer is the overlap between a
    debtor's interval and a creditor's. This distributes the work across many tasks even when one circle
    contains most users.
    """
    amount = F.abs("net_balance")
    open_balances = balances.filter(F.col("net_balance") != 0).withColumns(
        {"pays": F.col("net_balance") < 0, "largest_first": -amount}
    )
    intervals = with_running_aggregates(
        open_balances,
        ["circle_id", "pays"],
        ["largest_first", "username"],
        end=RunningAggregate(F.sum, amount, inclusive=True),
    )
    # Each transfer ends at an interval endpoint and pairs the next debtor and creditor intervals to end.
    interval = F.struct("end", (F.col("end") - amount).alias("start"), "username")
    matched = with_running_aggregates(
        intervals,
        ["circle_id"],
        ["end", "pays"],
        payer=RunningAggregate(
            F.min, F.when(F.col("pays"), interval), backwards=True, inclusive=True
        ),
        payee=RunningAggregate(
            F.min, F.when(~F.col("pays"), interval), backwards=True, inclusive=True
        ),
    )
    overlap = (F.col("end") - F.greatest("payer.start", "payee.start")).cast(TOTAL_TYPE)
    # When two intervals share an endpoint, the second row has no remaining overlap and is dropped.
    return matched.filter(F.col("payee").isNotNull() & (overlap > 0)).select(
        "circle_id",
        F.col("payer.username").alias("payer"),
        F.col("payee.username").alias("payee"),
        overlap.alias("amount"),
    )


def settle(shares: DataFrame) -> DataFrame:
    """Return the transfers within each circle that bring every balance to zero."""
    debts = materialize(compute_net_debts(shares), "debts")
    circles = connected_components(
        debts.selectExpr("debtor AS src", "creditor AS dst")
    ).toDF("username", "circle_id")
    return compute_transfers(compute_net_positions(debts).join(circles, "username"))


@tidy
def settlement_plan(spark: SparkSession, source: str) -> DataFrame:
    """Build a plan that settles each circle's debts with fewer transfers than it has members.

    Debtors and creditors are each sorted by amount, largest first. The first debtor pays the first creditor
    until either is settled, then the next takes their place. Returns one row per transfer. Together, the
    transfers bring every balance to exactly zero.
    """
    return settle(explode_members(spark, source))
