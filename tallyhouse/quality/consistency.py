"""Cross-table checks on the silver layer: referential integrity, timestamp consistency and log reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.activity import APP_VERBS, has_verb, stated_subject
from tallyhouse.functions.dates import cast_to_date, month_label, month_number
from tallyhouse.functions.members import list_members
from tallyhouse.functions.text import normalize_text, is_non_empty
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.silver.tables import Silver
from tallyhouse.silver.wide import (
    MATCH_KEYS,
    extract_logged_actions,
    predates_log,
    with_last_action,
)


def find_unknown_usernames(
    entries: DataFrame, activities: DataFrame, users: DataFrame
) -> DataFrame:
    """Count references to unknown usernames per source column, suggesting an account with the same normalized name."""

    def select_references(df: DataFrame, source: str, name: Column) -> DataFrame:
        return df.select(F.lit(source).alias("source"), name.alias("name"))

    references = [
        select_references(entries, "paid_by", F.col("paid_by")),
        select_references(entries, "entry_created_by", F.col("entry_created_by")),
        select_references(entries, "owed_by", F.explode(list_members("owed_by"))),
        select_references(activities, "activity", F.col("username")),
    ]
    names = union_by_name(references).filter(is_non_empty("name"))
    counts = names.groupBy("source", "name").agg(F.count("*").alias("reference_count"))
    accounts = users.select(F.col("username").alias("name")).distinct()
    suggestions = accounts.groupBy(normalize_text("name").alias("folded")).agg(
        F.min("name").alias("likely_username")
    )
    unknown_names = counts.join(accounts, "name", "left_anti").withColumn(
        "folded", normalize_text("name")
    )
    return lookup_join(unknown_names, suggestions, "folded").select(
        "source", "name", "reference_count", "likely_username"
    )


def count_timestamp_conflicts(
    entries: DataFrame, activities: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the rows checked (both values non-null) and the violations for each of four timestamp checks."""
    created_at = F.col("entry_created_at")
    signups = (
        users.filter(F.col("username").isNotNull())
        .groupBy(F.col("username").alias("entry_created_by"))
        .agg(F.min("user_created_at").alias("signed_up_at"))
    )
    entry_results = _count_check_violations(
        lookup_join(entries, signups, "entry_created_by"),
        updated_before_created=F.col("entry_updated_at") < created_at,
        dated_after_created=F.col("date") > cast_to_date(created_at),
        created_before_signup=created_at < F.col("signed_up_at"),
    )
    return entry_results.union(
        _count_check_violations(
            activities,
            activity_day_mismatch=F.col("date") != cast_to_date("activity_created_at"),
        )
    )


def _count_check_violations(df: DataFrame, **checks: Column) -> DataFrame:
    check_counts = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count(is_violation).alias("rows_checked"),
            F.count_if(is_violation).alias("violations"),
        )
        for name, is_violation in checks.items()
    )
    return df.agg(F.array(*check_counts).alias("tallies")).select(F.inline("tallies"))


def compute_log_coverage(entries: DataFrame, activities: DataFrame) -> DataFrame:
    """Aggregate expenses by month and activity log match status.

    ``logged`` expenses match an activity and ``early`` ones predate the log. Those that are ``both`` may be
    double-counted in the wide table, and ``dropped`` ones are missing from it.
    """
    keys = [*MATCH_KEYS, "kind"]
    actions = (
        extract_logged_actions(activities)
        .groupBy(*keys)
        .agg(F.count("*").alias("log_lines"))
    )
    # Duplicates compress too well for Spark to detect the skew, so aggregate them before the join.
    expenses = (
        with_last_action(entries)
        .groupBy(*keys, "date")
        .agg(F.count("*").alias("entry_count"), money.total("price").alias("price"))
        .withColumn("is_early", predates_log(activities))
    )
    is_logged = F.col("log_lines").isNotNull()
    is_early = F.col("is_early")
    status = (
        F.when(is_logged & is_early, "both")
        .when(is_logged, "logged")
        .when(is_early, "early")
        .otherwise("dropped")
    )
    return (
        lookup_join(expenses, actions, *keys)
        .groupBy(month_number("date").alias("year_month"), status.alias("status"))
        .agg(
            F.sum("entry_count").alias("entry_count"),
            money.total("price").alias("total_price"),
        )
        .withColumn("year_month", month_label("year_month"))
    )


def find_unmatched_creations(entries: DataFrame, activities: DataFrame) -> DataFrame:
    """Return creation events with no matching expense, flagging those followed by a deletion event."""
    keys = ["username", "activity_created_at", "subject"]

    def select_events(condition: Column) -> DataFrame:
        events = activities.filter(condition).withColumn(
            "subject", stated_subject(F.col("activity"))
        )
        return events.select(*keys).dropna()

    entry_keys = entries.select(
        "entry_created_by", "entry_created_at", normalize_text("items")
    ).toDF(*keys)
    # Unlike an anti-join, a union and groupBy collapses duplicates before the shuffle.
    orphans = (
        union_by_name(
            [
                select_events(APP_VERBS.is_creation()),
                entry_keys.withColumn("is_stored", F.lit(True)),
            ]
        )
        .groupBy(*keys)
        .agg(F.count("is_stored").alias("entries"))
        .filter(F.col("entries") == 0)
    )
    deletions = (
        select_events(has_verb("deleted"))
        .groupBy("username", "subject")
        .agg(F.max("activity_created_at").alias("deleted_at"))
    )
    later_deleted = F.coalesce(
        F.col("deleted_at") >= F.col("activity_created_at"), F.lit(False)
    )
    return lookup_join(orphans, deletions, "username", "subject").select(
        *keys, later_deleted.alias("later_deleted")
    )


def invalid_user_references(spark: SparkSession, source: str) -> DataFrame:
    """List usernames in expenses or activities that have no matching account, with a suggested match.

    Returns one row per name and source: payer, author, member list or activity log. The suggestion is
    an account whose name differs only in case or leading and trailing spaces.
    """
    silver = Silver(spark, source)
    return find_unknown_usernames(silver.entries, silver.activities, silver.users)


def timestamp_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Count expenses and activities whose timestamps conflict with each other or with the author's signup.

    Returns one row for each of four checks: updated before creation, dated after the creation day, created
    before the author signed up, and an activity date that does not match its timestamp. Rows where either
    compared value is null are skipped.
    """
    silver = Silver(spark, source)
    return count_timestamp_conflicts(silver.entries, silver.activities, silver.users)


def entry_log_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Report the monthly count and amount of expenses that the wide table drops or may double-count.

    Returns one row per month and status. ``logged`` expenses match an activity and ``early`` ones predate the
    log. Those that are ``both`` can appear in the wide table twice, and ``dropped`` ones are missing from the
    wide and gold tables. This report counts each expense once.
    """
    silver = Silver(spark, source)
    return compute_log_coverage(silver.entries, silver.activities_with_repeats)


def orphan_activities(spark: SparkSession, source: str) -> DataFrame:
    """Find creation events with no matching expense, for example after a deletion or a lost write.

    Returns one row per user, minute and subject with a logged creation but no matching expense by that author.
    ``later_deleted`` indicates whether a deletion was also logged; the remaining rows need investigation.
    """
    silver = Silver(spark, source)
    return find_unmatched_creations(silver.entries, silver.activities_with_repeats)
