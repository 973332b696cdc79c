"""Build the wide table by joining expenses to their activities, payer accounts and calendar dates.

Expenses and activities share no id, so they are joined on the payer, the minute of the expense's last
action and its normalized description. The activity must also mention that action: ``updated`` if the
expense was edited, otherwise ``created``. Expenses that predate the activity log are kept even if unmatched.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import WIDE
from tallyhouse.functions.activity import subject
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.silver.calendar import with_calendar

# Fallback start date for a log that has no dated activities.
DEFAULT_LOG_START = date(2024, 9, 1)
# The timestamp comes first because it has the highest cardinality, which makes sorting by these keys cheap.
MATCH_KEYS = ["matched_at", "paid_by", "label"]
CREATED, UPDATED = "created", "updated"

_ANY_ACTION = ""
_SENTENCE_BUCKETS = 1024


def with_last_action(entries: DataFrame) -> DataFrame:
    """Add the join keys and action type (``kind``) of each expense's last action."""
    return entries.withColumns(
        {
            "matched_at": F.coalesce("entry_updated_at", "entry_created_at"),
            "label": normalize_text("items"),
            "kind": F.when(F.col("entry_updated_at").isNull(), CREATED).otherwise(
                UPDATED
            ),
        }
    )


def parse_log_lines(activities: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the expense join keys from each log line, keeping ``activity`` and any ``extra_columns``."""
    return activities.select(
        F.col("username").alias("paid_by"),
        F.col("activity_created_at").alias("matched_at"),
        subject(F.col("activity")).alias("label"),
        "activity",
        *extra_columns,
    )


def mentions_action(action_type: Column | str) -> Column:
    """Return whether the lowercased ``activity`` contains ``action_type``."""
    return F.lower("activity").contains(action_type)


def extract_logged_actions(activities: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the log lines that can match an expense, with one row per action type (``kind``) mentioned."""
    log_lines = parse_log_lines(
        activities.filter(mentions_action(CREATED) | mentions_action(UPDATED)),
        *extra_columns,
    )
    actions = log_lines.dropna(subset=MATCH_KEYS).withColumn(
        "kind", F.explode(F.lit([CREATED, UPDATED]))
    )
    return actions.filter(mentions_action(F.col("kind")))


def predates_log(activities: DataFrame) -> Column:
    """Return whether an expense's ``date`` is before the log's start date; false for a null date."""
    return _is_before(activities.agg(_log_start_date()).scalar())


def _log_start_date() -> Column:
    return F.coalesce(F.min("date"), F.lit(DEFAULT_LOG_START))


def _is_before(cutoff_date: Column) -> Column:
    return F.coalesce(F.col("date") < cutoff_date, F.lit(False))


def _build_log_predicates(
    entries: DataFrame, activities: DataFrame
) -> tuple[Column, Column]:
    """Build two predicates from one log scan: the expense predates the log, and the ``activity`` could match.

    Over half of the log can never match. An activity without ``for``, such as ``opened the app``, only matches
    an expense whose description happens to equal its subject. These rare activities are sent to every task as
    a bounded set of hash buckets, so the rest are filtered out before being parsed or shuffled. Descriptions
    are shuffled as hashes; a collision only causes a harmless false positive in this prefilter.
    """
    activity = F.col("activity")
    bucket = F.pmod(F.hash(activity), F.lit(_SENTENCE_BUCKETS))
    activity_without_for = F.when(~activity.contains("for"), activity).alias("activity")
    distinct_activities = activities.groupBy(activity_without_for).agg(
        F.min("date").alias("date")
    )
    label_hashes = (
        entries.filter("items IS NOT NULL")
        .select(F.xxhash64(normalize_text("items")).alias("wording"))
        .distinct()
    )
    matched_buckets = F.collect_set(F.when(F.col("wording").isNotNull(), bucket))
    log_stats = (
        distinct_activities.join(
            label_hashes, F.xxhash64(subject(activity)) == F.col("wording"), "left"
        )
        .agg(
            F.struct(
                _log_start_date().alias("start"), matched_buckets.alias("coincidences")
            )
        )
        .scalar()
    )
    return _is_before(log_stats["start"]), activity.contains("for") | F.array_contains(
        log_stats["coincidences"], bucket
    )


def match_entries(
    entries: DataFrame, activities: DataFrame, activity_filter: Column | None = None
) -> DataFrame:
    """Return the distinct expenses that match an activity or predate the log, each with its ``activity``.

    An expense that predates the log matches any activity at its creation time and is kept even if unmatched.
    If it was edited later, it is also matched against that update, so it can appear twice. Exploding these
    lookups per expense lets one join handle them all, and no two lookups can produce the same row. Duplicate
    expenses have the same join keys, so deduplication reuses the join's shuffle.
    """
    is_early = F.col("is_early")
    created_at = F.col("entry_created_at")
    creation_lookup = F.struct(
        created_at.alias("matched_at"), F.lit(_ANY_ACTION).alias("kind")
    )
    last_action_lookup = F.struct("matched_at", "kind")
    lookups = (
        F.when(~is_early, F.array(last_action_lookup))
        .when(created_at.eqNullSafe(F.col("matched_at")), F.array(creation_lookup))
        .otherwise(F.array(creation_lookup, last_action_lookup))
    )
    is_before_log_start, is_candidate = _build_log_predicates(entries, activities)
    candidates = activities.filter(is_candidate)
    if activity_filter is not None:
        candidates = candidates.filter(activity_filter)
    return (
        with_last_action(entries.withColumn("is_early", is_before_log_start))
        .select(*entries.columns, "label", F.inline(lookups))
        .repartition(*MATCH_KEYS)
        .distinct()
        .join(parse_log_lines(candidates), MATCH_KEYS, "left")
        .filter((F.col("kind") == _ANY_ACTION) | mentions_action(F.col("kind")))
        .withColumn(
            "activity_created_at",
            F.when(F.col("activity").isNotNull(), F.col("matched_at")),
        )
        .drop("matched_at", "label", "kind")
    )


def with_payer_accounts(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left join each row to every distinct account record of its payer, with nulls if there is none."""
    accounts = (
        users.filter(F.col("username").isNotNull())
        .distinct()
        .withColumn("paid_by", F.col("username"))
    )
    return lookup_join(df, accounts, "paid_by")


def build_wide_table(
    entries: DataFrame,
    activities: DataFrame,
    users: DataFrame,
    calendar: DataFrame,
    activity_filter: Column | None = None,
) -> DataFrame:
    """Build the wide table from the three cleaned tables and the calendar.

    If the matches are known to be in one part of the log, pass ``activity_filter`` to avoid shuffling
    the rest. The log's start date is still computed from the unfiltered log.
    """
    enriched_df = with_payer_accounts(
        match_entries(entries, activities, activity_filter), users
    )
    return with_calendar(enriched_df, calendar, "left").selectExpr(*WIDE.columns)
