"""Exact decimal arithmetic for monetary amounts, rounding half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.catalog import PRICE, TOTAL_TYPE

# Price range accepted by the data quality rules.
LOWEST_PRICE, HIGHEST_PRICE = 0, 99999


def is_plausible_price(price: Column) -> Column:
    return price.between(LOWEST_PRICE, HIGHEST_PRICE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def split_evenly(amount: Column, count: Column) -> Column:
    """Divide ``amount`` by ``count`` and round to cents. Returns null if ``count`` is zero or null."""
    return F.try_divide(amount, count).cast(PRICE)
