"""Streaming jobs that clean the activity log, aggregate it by hour and join it to expenses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import (
    BRONZE_ACTIVITIES,
    BRONZE_ENTRIES,
    ENTRY_MATCHES,
    HOURLY_ACTIVITY,
    MATCH_CANDIDATES,
    SILVER_ACTIVITIES,
)
from tallyhouse.functions.activity import APP_VERBS
from tallyhouse.functions.dates import truncate_to_hour
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.silver.cleaning import clean_entries, parse_activities
from tallyhouse.silver.wide import MATCH_KEYS, extract_logged_actions, with_last_action
from tallyhouse.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob
from tallyhouse.streaming.seen import DeduplicationStore

_EVENT_TIME_COLUMN = "activity_created_at"
_JOIN_KEYS = [*MATCH_KEYS, "kind"]


def build_match_candidates(
    bronze_entries: DataFrame, bronze_activities: DataFrame
) -> DataFrame:
    """Union the candidate expenses and log lines into one narrow DataFrame. ``activity`` is null for expenses."""
    entries = with_last_action(clean_entries(bronze_entries)).select(
        *_JOIN_KEYS, "items", "price"
    )
    return union_by_name(
        [
            entries.dropna(subset=_JOIN_KEYS),
            extract_logged_actions(parse_activities(bronze_activities)),
        ]
    )


def find_new_matches(candidates: DataFrame) -> DataFrame:
    """Join expenses to the log lines for their last action, returning pairs where at least one side ``is_new``."""
    entries = candidates.filter(F.col("activity").isNull()).drop("activity")
    log_lines = candidates.filter(F.col("activity").isNotNull()).drop("items", "price")
    is_new = F.col("is_new")
    # Each join has the micro-batch on one side, so Spark can broadcast a small batch and avoid shuffling stored rows.
    matches = [
        entries.filter(is_new).join(log_lines, _JOIN_KEYS),
        entries.filter(~is_new).join(log_lines.filter(is_new), _JOIN_KEYS),
    ]
    return union_by_name(
        joined_df.select(*ENTRY_MATCHES.columns) for joined_df in matches
    )


def stream_silver_activities(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Clean, deduplicate and append incoming activities, regardless of how late duplicates arrive.

    The output has the same rows as ``silver_activities``. It is partitioned by day, and each micro-batch is
    deduplicated only against the days that it affects.
    """
    job = StreamJob(spark, SILVER_ACTIVITIES.name, source, target, schedule)
    job.for_each_batch(
        parse_activities(job.read(BRONZE_ACTIVITIES)),
        DeduplicationStore(job.target, SILVER_ACTIVITIES, _EVENT_TIME_COLUMN).add,
    )
    return job.target.read_or_empty(SILVER_ACTIVITIES)


def stream_hourly_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of visits, creations and modifications by event time, including late rows.

    Returns the stored table, with one row per clock hour that has activities. Duplicates are counted once,
    however late they arrive. Each micro-batch recomputes only the days that it affects.
    """
    job = StreamJob(spark, HOURLY_ACTIVITY.name, source, target, schedule)
    dedup_store = DeduplicationStore(
        job.target,
        SILVER_ACTIVITIES.named(f"{HOURLY_ACTIVITY.name}_rows"),
        _EVENT_TIME_COLUMN,
    )

    def upsert_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            dedup_store.add(batch_df, batch_id)
            .groupBy(truncate_to_hour(F.col(_EVENT_TIME_COLUMN)).alias("hour_start"))
            .agg(*APP_VERBS.counts())
        )
        hourly_dfs = [counts]
        if job.target.is_complete(HOURLY_ACTIVITY):
            hourly_dfs.append(job.target.read(HOURLY_ACTIVITY))
        # Counts never decrease, so the maximum is the latest value.
        latest_counts = (F.max(name).alias(name) for name in counts.columns[1:])
        job.target.replace(
            HOURLY_ACTIVITY,
            union_by_name(hourly_dfs).groupBy("hour_start").agg(*latest_counts),
        )

    job.for_each_batch(
        parse_activities(job.read(BRONZE_ACTIVITIES)).filter(
            F.col(_EVENT_TIME_COLUMN).isNotNull()
        ),
        upsert_hourly_counts,
    )
    return job.target.read_or_empty(HOURLY_ACTIVITY)


def stream_entry_activity_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Join incoming expenses to the activities that logged them, regardless of arrival order.

    Appends one row per distinct pair that matches on payer, minute and description, as in the wide table,
    with its action type (created or updated). Unmatched rows are retained indefinitely in a state table
    partitioned by day.
    """
    job = StreamJob(spark, ENTRY_MATCHES.name, source, target, schedule)
    dedup_store = DeduplicationStore(job.target, MATCH_CANDIDATES, "matched_at")

    def append_new_matches(batch_df: DataFrame, batch_id: int) -> None:
        job.target.append_batch(
            ENTRY_MATCHES,
            find_new_matches(dedup_store.add(batch_df, batch_id)),
            batch_id,
        )

    job.for_each_batch(
        build_match_candidates(job.read(BRONZE_ENTRIES), job.read(BRONZE_ACTIVITIES)),
        append_new_matches,
    )
    return job.target.read_or_empty(ENTRY_MATCHES)
