"""Net cost per user after allocating expense shares, regardless of who paid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import TOTAL_TYPE
from tallyhouse.debts.shares import (
    lent_and_borrowed_aggs,
    compute_member_shares,
    unpivot_shares_by_user,
)
from tallyhouse.functions import money
from tallyhouse.functions.dates import month_label, month_number
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.silver.subsets import filter_dated_payments
from tallyhouse.silver.tables import Silver


def compute_monthly_costs(entries: DataFrame) -> DataFrame:
    """Return the amounts paid, lent and borrowed, and the resulting net ``cost``, per user and month."""
    payments = filter_dated_payments(entries)
    paid = payments.select(F.col("paid_by").alias("username"), "date", "price")
    return (
        union_by_name([paid, unpivot_shares_by_user(compute_member_shares(payments))])
        .groupBy("username", month_number("date").alias("year_month"))
        .agg(money.sum_or_zero("price").alias("paid"), *lent_and_borrowed_aggs())
        .withColumn("year_month", month_label("year_month"))
        .withColumn(
            "cost", (F.col("paid") - F.col("lent") + F.col("borrowed")).cast(TOTAL_TYPE)
        )
    )


def user_monthly_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's monthly net cost after splitting shared expenses.

    The spending tables attribute the full price to the payer. Here, cost is the amount paid, minus shares
    lent, plus shares borrowed. Returns one row per user and month, using expenses that have a payer, a date
    and a price. Each month's costs sum exactly to the total paid that month.
    """
    return compute_monthly_costs(Silver(spark, source).entries)
