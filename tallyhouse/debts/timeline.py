"""Track pairwise debt balances over time. Shares are aggregated by day before applying window functions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.catalog import TOTAL_TYPE
from tallyhouse.debts.shares import (
    PAIR_KEYS,
    normalize_pairs,
    explode_members,
    with_direction,
)
from tallyhouse.functions import money
from tallyhouse.functions.dates import REPORTING_DATE
from tallyhouse.operators.bursts import with_run_number


def find_debt_periods(shares: DataFrame) -> DataFrame:
    """Return the open date, close date and peak balance of each period in which one user owed another.

    A period closes on the first date the pair's balance reaches zero or changes sign.
    """
    date_window = Window.partitionBy(*PAIR_KEYS).orderBy("date")
    balances = (
        normalize_pairs(shares.filter(F.col("date").isNotNull()))
        .groupBy(*PAIR_KEYS, "date")
        .agg(money.total("owed").alias("owed"))
        .withColumns(
            {
                "balance": F.sum("owed").over(date_window),
                "next_date": F.lead("date").over(date_window),
            }
        )
        .withColumn("sign", F.signum("balance").cast("int"))
    )

    def is_sign_unchanged(window: WindowSpec) -> Column:
        return F.col("sign") == F.lag("sign").over(window)

    periods = (
        with_run_number(balances, PAIR_KEYS, "date", is_sign_unchanged)
        .filter(F.col("sign") != 0)
        .groupBy(*PAIR_KEYS, "run", "sign")
        .agg(
            F.min("date").alias("opened_on"),
            F.when(F.count("next_date") == F.count("*"), F.max("next_date")).alias(
                "closed_on"
            ),
            F.max(F.abs("balance")).cast(TOTAL_TYPE).alias("peak_balance"),
        )
    )
    return with_direction(periods, "sign").drop("run", "sign")


def compute_debt_aging(shares: DataFrame, as_of: date) -> DataFrame:
    """Bucket each pair's outstanding debt by age on ``as_of``. Reverse debts offset the oldest shares first (FIFO)."""
    owed = F.col("owed")
    newest_first = Window.partitionBy(*PAIR_KEYS).orderBy(F.desc("date"))
    unbounded_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_totals = (
        normalize_pairs(shares.filter((F.col("share") > 0) & (F.col("date") <= as_of)))
        .groupBy(*PAIR_KEYS, "date")
        .agg(
            money.sum_or_zero(F.when(owed > 0, owed)).alias("by_first"),
            money.sum_or_zero(F.when(owed < 0, -owed)).alias("by_second"),
        )
        .withColumn(
            "balance",
            F.sum(F.col("by_first") - F.col("by_second")).over(unbounded_window),
        )
        .withColumn(
            "borrowed",
            F.when(F.col("balance") > 0, F.col("by_first")).otherwise(
                F.col("by_second")
            ),
        )
    )
    # With FIFO repayment, the outstanding balance consists of the newest shares.
    borrowed_since = F.sum("borrowed").over(newest_first) - F.col("borrowed")
    age = F.datediff(F.lit(as_of), "date")
    open_amount = F.col("open")
    age_buckets = (
        daily_totals.withColumn(
            "open",
            F.least("borrowed", F.abs("balance") - borrowed_since).cast(TOTAL_TYPE),
        )
        .filter(open_amount > 0)
        .groupBy(*PAIR_KEYS, "balance")
        .agg(
            money.total(open_amount).alias("outstanding"),
            money.sum_or_zero(F.when(age <= 30, open_amount)).alias("days_0_30"),
            money.sum_or_zero(F.when(age.between(31, 90), open_amount)).alias(
                "days_31_90"
            ),
            money.sum_or_zero(F.when(age > 90, open_amount)).alias("days_over_90"),
            F.min("date").alias("oldest_open_date"),
        )
    )
    return with_direction(age_buckets, "balance").drop("balance")


def reimbursement_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Report the open date, peak balance and close date of each debt between two users.

    Tracks each pair's daily running balance and returns one row per continuous period with the same debtor.
    A period closes on the first date the balance reaches zero or changes sign. ``closed_on`` is null for
    periods that are still open.
    """
    return find_debt_periods(explode_members(spark, source))


def debt_aging(
    spark: SparkSession, source: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Split outstanding debts into aging buckets of 0-30, 31-90 and over 90 days.

    Useful for payment reminders. Includes positive shares through ``as_of``, with shares in the opposite
    direction offsetting the oldest first (FIFO). Returns one row per debtor and creditor with an open balance.
    """
    return compute_debt_aging(explode_members(spark, source), as_of)
