"""Forecast each payer's spending for the next month from a linear trend over the previous twelve."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import TOTAL_TYPE
from tallyhouse.functions import money
from tallyhouse.functions.dates import month_number, shift_month
from tallyhouse.functions.text import is_non_empty
from tallyhouse.silver.tables import Silver

FORECAST_MONTH = date(2025, 12, 1)
HISTORY_MONTHS = 12


def forecast_spending(
    entries: DataFrame, forecast_month: date = FORECAST_MONTH
) -> DataFrame:
    """Fit a least-squares trend per payer to the months before ``forecast_month``, and extrapolate to that month.

    Months without spending count as 0, and forecasts are floored at 0. Because the months are fixed, the
    fit reduces to two sums per payer, so it needs one shuffle and is exact until rounding.
    """
    months = HISTORY_MONTHS
    start = shift_month(forecast_month, -months)
    end = shift_month(forecast_month, 0)
    # Centre the month index on the period's midpoint, and double it to keep it an integer.
    centred_month = 2 * F.col("month") - (months - 1)
    slope = F.col("moment") * 6 / (months * (months**2 - 1))
    forecast = (F.col("total") * (months - 1) + F.col("moment") * 3) / (
        months * (months - 1)
    )
    return (
        entries.filter(
            is_non_empty("paid_by") & money.is_plausible_price(F.col("price"))
        )
        .filter((F.col("date") >= start) & (F.col("date") < end))
        .withColumn("month", month_number("date") - month_number(F.lit(start)))
        .groupBy("paid_by")
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1, month)"))).alias("active_months"),
            money.total("price").alias("total"),
            F.sum(F.col("price") * centred_month).cast(TOTAL_TYPE).alias("moment"),
        )
        .select(
            "paid_by",
            "active_months",
            F.round(slope, 4).cast("double").alias("monthly_trend"),
            F.round(F.greatest(forecast, F.lit(0)), 4).cast("double").alias("forecast"),
        )
    )


def forecast_user_spend(
    spark: SparkSession, source: str, forecast_month: date = FORECAST_MONTH
) -> DataFrame:
    """Fit a trend to each payer's last twelve months of spending, and forecast the next month.

    Returns one row per payer with plausible prices in the twelve months before ``forecast_month``. The trend
    is the least-squares slope, with empty months counted as 0. Forecasts are floored at 0.
    """
    return forecast_spending(Silver(spark, source).entries, forecast_month)
