"""Month-over-month price changes, controlling for purchase mix and volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label, month_number
from tallyhouse.operators.medians import medians
from tallyhouse.silver.subsets import get_labelled_entries
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.scratch import tidy

# With fewer prices in a month, a single mistyped amount could determine a label's median.
MIN_PRICES = 3


def compute_monthly_price_changes(
    entries: DataFrame, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Compute month-over-month price change from the weighted geometric mean of per-label median price ratios."""
    price = F.col("price")
    purchases = F.col("purchases")
    valid_entries = (
        get_labelled_entries(entries)
        .filter((price > 0) & money.is_plausible_price(price))
        .withColumn("month", month_number("date"))
    )
    label_window = Window.partitionBy("label").orderBy("month")
    return (
        medians(valid_entries, ["label", "month"], price, purchases=F.count("*"))
        .filter(purchases >= min_prices)
        .select(
            "month",
            F.lag("month").over(label_window).alias("previous_month"),
            F.least(purchases, F.lag(purchases).over(label_window)).alias("weight"),
            (F.log("median") - F.log(F.lag("median").over(label_window))).alias(
                "log_ratio"
            ),
        )
        .filter(F.col("previous_month") == F.col("month") - 1)
        .groupBy("month")
        .agg(
            F.count("*").alias("wordings"),
            F.sum("weight").alias("purchases"),
            F.expm1(
                F.sum(F.col("weight") * F.col("log_ratio")) / F.sum("weight")
            ).alias("price_change"),
        )
        .select(
            month_label("month").alias("year_month"),
            "wordings",
            "purchases",
            "price_change",
        )
    )


@tidy
def price_inflation(
    spark: SparkSession, source: str, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Measure like-for-like monthly inflation, separating price increases from higher purchase volume.

    A label is included if it has at least ``min_prices`` positive, plausible prices in both the current and the
    previous month. It contributes the ratio of its two median prices, weighted by the smaller purchase count.
    Returns one row per month with qualifying labels; a ``price_change`` of 0.02 means a 2% increase.
    """
    return compute_monthly_price_changes(Silver(spark, source).entries, min_prices)
