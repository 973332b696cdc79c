"""App usage analytics: peak dates and hours, sessions, and the delay from visit to expense creation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.activity import APP_VERBS
from tallyhouse.functions.dates import cast_to_date, minutes_between, month_number
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.bursts import bursts
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.silver.calendar import with_calendar
from tallyhouse.silver.subsets import filter_timed_user_activities
from tallyhouse.silver.tables import Silver

SESSION_GAP_MINUTES = 30
SUNDAY, SATURDAY = 1, 7


def _unique_users() -> Column:
    return F.count_distinct(F.when(is_non_empty("username"), F.col("username"))).alias(
        "unique_users"
    )


def rank_dates_by_activity(activities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the activity count, distinct user count and rank for each calendar date with activity."""
    # The unpartitioned window is safe: it ranks at most 5,844 rows, one per calendar day.
    rank_window = Window.orderBy(F.desc("activity_count"))
    return (
        with_calendar(activities, calendar)
        .groupBy("date")
        .agg(F.count("*").alias("activity_count"), _unique_users())
        .withColumn("busy_rank", F.rank().over(rank_window))
    )


def aggregate_by_hour_of_week(activities: DataFrame) -> DataFrame:
    """Count activities, creations and distinct users for all 168 hours of the week, including empty hours."""
    event_time = F.col("activity_created_at")
    activities_with_hour = activities.filter(event_time.isNotNull()).select(
        F.dayofweek(cast_to_date(event_time)).alias("day_of_week"),
        F.hour(event_time).alias("hour"),
        "username",
        "activity",
        event_time,
    )
    hour_spine = activities.sparkSession.range(0, 7 * 24, 1, 1).selectExpr(
        "int(id div 24 + 1) AS day_of_week", "int(pmod(id, 24)) AS hour"
    )
    return (
        union_by_name([activities_with_hour, hour_spine])
        .groupBy("day_of_week", "hour")
        .agg(
            F.col("day_of_week").isin(SUNDAY, SATURDAY).alias("is_weekend"),
            F.count(event_time).alias("activity_count"),
            F.count_if(APP_VERBS.is_creation()).alias("create_count"),
            _unique_users(),
        )
    )


def sessionize(
    activities: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each user's activities into sessions, splitting on inactivity gaps longer than ``gap_minutes``."""
    return bursts(
        filter_timed_user_activities(activities),
        ["username"],
        "activity_created_at",
        gap_minutes,
        activity_count=F.count("*"),
        create_count=F.count_if(APP_VERBS.is_creation()),
    ).withColumnsRenamed({"first_at": "session_start", "last_at": "session_end"})


def match_creations_to_last_visit(activities: DataFrame) -> DataFrame:
    """Match each minute in which a user created expenses to their latest visit as of that minute.

    The last visit is forward-filled over the combined visit and creation events, with unbounded lookback.
    This avoids joining visits to creations, and a task processes one user-month at a time.
    """
    event_time = F.col("activity_created_at")
    minute_counts = (
        filter_timed_user_activities(
            activities.filter(APP_VERBS.is_creation() | APP_VERBS.is_visit())
        )
        .groupBy("username", event_time)
        .agg(
            F.count_if(APP_VERBS.is_creation()).alias("creations"),
            F.count("*").alias("actions"),
        )
    )
    # Detect visits using both counts so that the two consumers of minute_counts can reuse one shuffle.
    last_visit = RunningAggregate(
        F.max, F.when(F.col("creations") < F.col("actions"), event_time), inclusive=True
    )
    return (
        with_running_aggregates(
            minute_counts,
            ["username"],
            ["activity_created_at"],
            month_number(event_time),
            last_visit_at=last_visit,
        )
        .filter(F.col("creations") > 0)
        .withColumn(
            "delay_minutes", minutes_between(F.col("last_visit_at"), event_time)
        )
        .drop("actions")
    )


def activity_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Rank dates by activity count and report the distinct users on each date.

    Returns one row per calendar date with activity. The busiest date has rank 1, and ties share a rank.
    The user count distinguishes broad usage from a single highly active account.
    """
    silver = Silver(spark, source)
    return rank_dates_by_activity(silver.activities, silver.calendar)


def activity_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate app usage and expense creation by day of week and hour.

    Always returns 168 rows, one per hour of the week, with Sunday as day 1 and empty hours zero-filled.
    Activities are bucketed by wall-clock time and aggregated across all weeks.
    """
    return aggregate_by_hour_of_week(Silver(spark, source).activities)


def activity_sessions(
    spark: SparkSession, source: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each user's activity using an inactivity timeout (30 minutes by default).

    Returns one row per session, with its start and end time, activity count and expense creation count.
    A gap of exactly ``gap_minutes`` does not end a session, and sessions can span midnight.
    """
    return sessionize(Silver(spark, source).activities, gap_minutes)


def visit_to_entry_delay(spark: SparkSession, source: str) -> DataFrame:
    """Measure the delay between opening the app and creating an expense.

    Returns one row per user and minute with a creation, matched to the latest visit in or before that
    minute, with unbounded lookback. The visit time and delay are null if there is no such visit.
    """
    return match_creations_to_last_visit(Silver(spark, source).activities)
