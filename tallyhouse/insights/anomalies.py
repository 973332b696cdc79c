"""Detection of duplicate submissions, recurring payments and price outliers among expenses with the same label."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.catalog import TOTAL_TYPE
from tallyhouse.functions import money
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.bursts import bursts, with_run_number
from tallyhouse.operators.joins import lookup_join, lookup_join_with_counts
from tallyhouse.operators.medians import histogram_medians
from tallyhouse.silver.subsets import get_labelled_entries
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.scratch import Scratch, tidy

DUPLICATE_WINDOW_MINUTES = 10
# Allowed gap in days between monthly payments, and the minimum number of payments to count as recurring.
MONTHLY_GAP_DAYS = (25, 35)
MIN_PAYMENTS = 4
# Minimum sample size for a label's baseline, and the outlier threshold in median absolute deviations (MADs).
MIN_PRICES, OUTLIER_DEVIATIONS = 5, 5
# Enough scale to store the MAD of whole-cent prices without rounding.
QUARTER_CENT_TYPE = "decimal(14,4)"


def find_duplicate_entries(
    entries: DataFrame, within_minutes: int = DUPLICATE_WINDOW_MINUTES
) -> DataFrame:
    """Return bursts of two or more expenses with the same payer, label and price, with the overcounted amount."""
    valid_entries = (
        get_labelled_entries(entries)
        .filter(is_non_empty("paid_by"))
        .dropna(subset=["price", "entry_created_at"])
    )
    return (
        bursts(
            valid_entries,
            ["paid_by", "label", "price"],
            "entry_created_at",
            within_minutes,
            entry_count=F.count("*"),
        )
        .filter(F.col("entry_count") > 1)
        .withColumn(
            "excess_amount",
            (F.col("price") * (F.col("entry_count") - 1)).cast(TOTAL_TYPE),
        )
    )


def find_recurring_payments(
    entries: DataFrame, min_payments: int = MIN_PAYMENTS
) -> DataFrame:
    """Return runs of consecutive payment dates about a month apart for each payer and label."""
    keys = ["paid_by", "label"]
    daily_totals = (
        get_labelled_entries(entries)
        .filter(is_non_empty("paid_by") & F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(money.total("price").alias("paid"))
    )

    def is_monthly_gap(window: WindowSpec) -> Column:
        return F.datediff("date", F.lag("date").over(window)).between(*MONTHLY_GAP_DAYS)

    return (
        with_run_number(daily_totals, keys, "date", is_monthly_gap)
        .groupBy(*keys, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("occurrences"),
            money.total("paid").alias("total_price"),
        )
        .filter(F.col("occurrences") >= min_payments)
        .drop("run")
    )


def _abs_deviation() -> Column:
    return F.abs(F.col("price") - F.col("median_price"))


def compute_price_baselines(
    prices: DataFrame, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Return the price ``count``, exact median and ``mad`` for each ``label`` with at least ``min_prices`` prices."""
    scratch = Scratch(prices.sparkSession, "prices")
    # Compute both medians from a price histogram so that the expenses are scanned only once.
    histogram = scratch.store(prices.groupBy("label", "price").count())
    medians = (
        histogram_medians(histogram, ["label"], ["price"], "count", sums=["count"])
        .filter(F.col("count") >= min_prices)
        .select("label", F.col("median").cast(QUARTER_CENT_TYPE).alias("median_price"))
    )
    deviations = scratch.store(
        lookup_join(histogram, medians, "label", how="inner").withColumn(
            "distance", _abs_deviation()
        )
    )
    scratch.release(histogram)
    mads = histogram_medians(
        deviations,
        ["label", "median_price"],
        ["distance", "price"],
        "count",
        sums=["count"],
    )
    return mads.select(
        "label",
        "count",
        "median_price",
        F.col("median").cast(QUARTER_CENT_TYPE).alias("mad"),
    )


def find_price_outliers(
    entries: DataFrame, mad_threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return expenses priced more than ``mad_threshold`` MADs from their label's median price."""
    prices = (
        get_labelled_entries(entries)
        .filter(F.col("price").isNotNull())
        .select("label", "paid_by", "date", "price")
    )
    baselines, total = Scratch(entries.sparkSession, "usual").store_and_measure(
        compute_price_baselines(prices), F.sum("count")
    )
    with_baselines = lookup_join_with_counts(
        prices, baselines, "label", "count", total or 0
    ).drop("count")
    return with_baselines.filter(
        (F.col("mad") > 0) & (_abs_deviation() > mad_threshold * F.col("mad"))
    )


def double_submitted_entries(spark: SparkSession, source: str) -> DataFrame:
    """Find expenses submitted more than once within minutes, and the overcounted amount.

    Expenses with the same payer, label and price form a burst while consecutive entries are within ten
    minutes. Returns one row per burst of two or more; ``excess_amount`` is the total of all but one entry.
    """
    return find_duplicate_entries(Silver(spark, source).entries)


def recurring_expenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect monthly bills: the same payer and label at least four times, about a month apart.

    Returns one row per run of dates 25 to 35 days apart, with its first date, last date and total. A
    missed or extra payment ends the run.
    """
    return find_recurring_payments(Silver(spark, source).entries)


@tidy
def price_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag expenses whose price is an outlier for their label, for example because of a mistyped zero.

    Returns one row per expense more than five median absolute deviations (``mad``) from its label's median
    price. Both statistics are exact and robust to outliers. Labels with fewer than five prices or with a
    ``mad`` of zero are skipped.
    """
    return find_price_outliers(Silver(spark, source).entries)
