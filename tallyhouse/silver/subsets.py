"""Filters for silver rows that have the fields required by user and time-based reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text, is_non_empty


def filter_timed_user_activities(activities: DataFrame) -> DataFrame:
    """Return activities that have a username and a timestamp."""
    return activities.filter(
        is_non_empty("username") & F.col("activity_created_at").isNotNull()
    )


def filter_dated_payments(entries: DataFrame) -> DataFrame:
    """Return expenses that have a payer, a date and a price."""
    return entries.filter(
        is_non_empty("paid_by") & F.col("date").isNotNull() & F.col("price").isNotNull()
    )


def get_labelled_entries(entries: DataFrame) -> DataFrame:
    """Normalize ``items`` into a ``label`` column and return the expenses with a non-empty label."""
    return entries.withColumn("label", normalize_text("items")).filter(
        is_non_empty("label")
    )
