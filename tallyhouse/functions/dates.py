"""Month and duration helpers for dates and NTZ timestamps, independent of the session time zone.

The app writes two-digit years, so all dates fall within one century. A daily table therefore has at
most 36,525 rows per key, and a monthly table at most 1,200. This bounds the size of window partitions
over those tables, regardless of key skew.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.catalog import TIMESTAMP_NTZ

# Default as-of date for reports.
REPORTING_DATE = date(2025, 11, 30)


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast(TIMESTAMP_NTZ)


def cast_to_date(timestamp: Column | str) -> Column:
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, a cheap grouping key where consecutive months differ by one."""
    date_col = cast_to_date(timestamp)
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(month_index: Column | str) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return year_month(
        F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), month_index)
    )


def year_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(cast_to_date(timestamp).cast("string"), 1, 7)


def shift_month(base_date: date, months: int) -> date:
    """Shift ``base_date`` by ``months`` and return the first day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def truncate_to_hour(timestamp: Column) -> Column:
    return cast_to_date(timestamp).cast(TIMESTAMP_NTZ) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return (end - start).cast("interval minute").cast("bigint")


def minute_number(timestamp: Column) -> Column:
    return minutes_between(timestamp_ntz_lit(date(2000, 1, 1)), timestamp)
