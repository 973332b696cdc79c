"""Spending over time: period totals, rolling sums, spikes and price quantiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import TOTAL_TYPE
from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label, month_number
from tallyhouse.functions.members import list_members
from tallyhouse.gold.patterns import with_expense_type
from tallyhouse.silver.subsets import filter_dated_payments
from tallyhouse.silver.tables import Silver

TRAILING_DAYS = 30
SPIKE_MONTHS, SPIKE_FACTOR = 3, 2
QUANTILES = dict(p50=0.5, p90=0.9, p99=0.99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_period_totals(wide: DataFrame) -> DataFrame:
    """Roll up expense count, distinct payers, and total and weekend spending by month, quarter, year and overall."""
    # Pre-aggregate by payer and month, because the rollup expands every input row into four.
    monthly_payer_totals = (
        wide.filter(F.col("year_month").isNotNull())
        .groupBy("year", "year_quarter", "year_month", "username")
        .agg(
            F.count("*").alias("entries"),
            money.total("price").alias("spent"),
            money.total(F.when(F.col("is_weekend"), F.col("price"))).alias(
                "spent_on_weekends"
            ),
        )
    )
    level = F.lit(["month", "quarter", "year", "all"])[F.bit_count(F.grouping_id())]
    period = F.coalesce(
        "year_month", "year_quarter", F.col("year").cast("string"), F.lit("all")
    )
    return (
        monthly_payer_totals.rollup("year", "year_quarter", "year_month")
        .agg(
            level.alias("level"),
            F.sum("entries").alias("entry_count"),
            F.count_distinct("username").alias("payers"),
            money.sum_or_zero("spent").alias("total_spending"),
            money.sum_or_zero("spent_on_weekends").alias("weekend_spending"),
        )
        .select(
            "level",
            period.alias("period"),
            "entry_count",
            "payers",
            "total_spending",
            "weekend_spending",
        )
    )


def compute_daily_running_totals(entries: DataFrame) -> DataFrame:
    """Compute the daily total, trailing 30-day total and running total per payer and payment date."""
    payer_window = Window.partitionBy("paid_by").orderBy("day_number")
    total_spent = F.sum("day_total")
    return (
        filter_dated_payments(entries)
        .groupBy("paid_by", "date")
        .agg(
            money.total("price").alias("day_total"),
            F.unix_date("date").alias("day_number"),
        )
        .select(
            "paid_by",
            "date",
            "day_total",
            total_spent.over(payer_window.rangeBetween(1 - TRAILING_DAYS, 0))
            .cast(TOTAL_TYPE)
            .alias("total_30_days"),
            total_spent.over(payer_window).cast(TOTAL_TYPE).alias("running_total"),
        )
    )


def find_spending_spikes(
    entries: DataFrame, lookback_months: int = SPIKE_MONTHS, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Find months where a payer spent over ``factor`` times their mean for the previous ``lookback_months``.

    The payer must have a payment in every lookback month, and the lookback total must be positive.
    """
    lookback_window = (
        Window.partitionBy("paid_by")
        .orderBy("month")
        .rangeBetween(-lookback_months, -1)
    )
    scaled_total = F.col("total_spending") * lookback_months
    previous_total = F.col("previous_total")
    return (
        filter_dated_payments(entries)
        .groupBy("paid_by", month_number("date").alias("month"))
        .agg(money.total("price").alias("total_spending"))
        .withColumns(
            {
                "previous_total": F.sum("total_spending")
                .over(lookback_window)
                .cast(TOTAL_TYPE),
                "previous_months": F.count("*").over(lookback_window),
            }
        )
        .filter(
            (F.col("previous_months") == lookback_months)
            & (previous_total > 0)
            & (scaled_total > previous_total * factor)
        )
        .select(
            "paid_by",
            month_label("month").alias("year_month"),
            "total_spending",
            "previous_total",
            (scaled_total.cast("double") / previous_total.cast("double")).alias(
                "ratio"
            ),
        )
    )


def count_people_per_expense(wide: DataFrame) -> DataFrame:
    """Summarize the number of distinct participants per expense, including the payer, by expense type."""
    participants = F.array_append(
        F.coalesce(list_members("owed_by"), F.array()),
        F.coalesce(F.trim("paid_by"), F.lit("")),
    )
    return (
        with_expense_type(wide)
        .withColumn(
            "people", F.array_size(F.array_remove(F.array_distinct(participants), ""))
        )
        .groupBy("expense_type")
        .agg(
            F.count("*").alias("entry_count"),
            F.avg("people").alias("avg_users_involved"),
            F.max("people").alias("max_users_involved"),
            money.total("price").alias("total_amount"),
        )
    )


def estimate_monthly_price_quantiles(
    entries: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the count and approximate p50, p90 and p99 of non-null prices for each month."""
    return (
        entries.filter(F.col("price").isNotNull())
        .groupBy(month_number("date").alias("month"))
        .agg(
            F.count("*").alias("entry_count"),
            F.percentile_approx("price", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            month_label("month").alias("year_month"),
            "entry_count",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def spend_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up spending by month, quarter, year and overall, with distinct payers and weekend spending.

    Returns one row per period in the wide table, such as ``2024-07``, ``2024-Q3``, ``2024`` or ``all``.
    Distinct payers are counted at every level because dashboards cannot sum monthly distinct counts.
    """
    return compute_period_totals(Silver(spark, source).wide)


def rolling_user_spend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each payer's daily spending, trailing 30-day total and running total.

    Returns one row per payer and payment date. The window covers 30 calendar days, including that date.
    Expenses with a missing payer, date or price are excluded.
    """
    return compute_daily_running_totals(Silver(spark, source).entries)


def spending_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Flag months in which a payer spent more than twice their average for the previous three months.

    Only payers with expenses in all three months are evaluated, so new users are not flagged. ``ratio``
    is the month's total divided by that average.
    """
    return find_spending_spikes(Silver(spark, source).entries)


def sharing_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of participants per expense for each expense type.

    Returns one row per type in ``expense_stats``. An expense's participants are its payer and the distinct
    names in ``owed_by``, excluding blanks.
    """
    return count_people_per_expense(Silver(spark, source).wide)


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile price using mergeable quantile sketches.

    Each estimate is an actual price from that month, with a rank error of at most 0.1%. Expenses
    without a date are grouped under a null month.
    """
    return estimate_monthly_price_quantiles(Silver(spark, source).entries)
