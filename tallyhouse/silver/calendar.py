"""The calendar dimension: one row per day, with the date attributes that dashboards group by."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2039, 12, 31)
# Cap the calendar at 200 years (a few megabytes) so that it is safe to broadcast.
MAX_DAYS = 73_050

_ATTRIBUTES = dict(
    day_of_month="day(date)",
    day_of_week="dayofweek(date)",
    day_name="date_format(date, 'EEEE')",
    day_short_name="dayname(date)",
    is_weekend="weekday(date) >= 5",
    week_of_month="int((day(date) + 6) div 7)",
    week_of_year="weekofyear(date)",
    month="month(date)",
    month_name="date_format(date, 'MMMM')",
    month_short_name="monthname(date)",
    quarter="quarter(date)",
    year="year(date)",
    year_month="left(string(date), 7)",
    year_quarter="format_string('%d-Q%d', year(date), quarter(date))",
    month_third="elt(int(least((day(date) + 9) div 10, 3)), 'First', 'Second', 'Third')",
    is_leap_year="dayofyear(make_date(year(date), 12, 31)) = 366",
    day_of_year="dayofyear(date)",
    first_day_of_month="trunc(date, 'month')",
    last_day_of_month="last_day(date)",
    days_in_month="day(last_day(date))",
    is_first_day_of_month="day(date) = 1",
    is_last_day_of_month="date = last_day(date)",
)


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day from ``start_date`` through ``end_date``. Weeks of the year are ISO; Sunday is day 1."""
    num_days = (end_date - start_date).days + 1
    if not 0 < num_days <= MAX_DAYS:
        raise ValueError(
            f"A calendar has between 1 and {MAX_DAYS} days, not {num_days}."
        )
    dates = spark.range(0, num_days, 1, 1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )
    return dates.selectExpr(
        "date", *(f"{expr} AS {name}" for name, expr in _ATTRIBUTES.items())
    )


def with_calendar(df: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Join the calendar attributes on ``date``. An inner join drops rows whose date is not in the calendar."""
    return df.join(F.broadcast(calendar), "date", how)
