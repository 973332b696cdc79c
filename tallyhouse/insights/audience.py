"""Active user counts, retention and usage by role."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.activity import APP_VERBS
from tallyhouse.functions.dates import cast_to_date, month_label, month_number
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.reshape import as_rows, union_by_name
from tallyhouse.silver.subsets import filter_timed_user_activities
from tallyhouse.silver.tables import Silver

TRAILING_DAYS = dict(users_1_day=1, users_7_days=7, users_30_days=30)
# 2^14 four-bit registers give a standard error below 1%.
SKETCH_PRECISION = 14


def _user_months(activities: DataFrame) -> DataFrame:
    return filter_timed_user_activities(activities).select(
        "username", month_number("activity_created_at").alias("month")
    )


def compute_monthly_active_users(activities: DataFrame) -> DataFrame:
    """Count each month's active users, new users and users retained from the previous month."""
    month = F.col("month")
    prev_active_month = F.get("months", F.col("place") - 1)
    # The collected set is bounded at 1,200 months per user.
    users = (
        _user_months(activities)
        .groupBy("username")
        .agg(F.sort_array(F.collect_set(month)).alias("months"))
    )
    # Also emit a row for the following month, which counts towards that month's retention denominator.
    month_rows = [
        dict(
            month=month,
            is_active=True,
            is_new=prev_active_month.isNull(),
            is_retained=prev_active_month == month - 1,
        ),
        dict(month=month + 1, is_active=False, is_new=False, is_retained=False),
    ]
    return (
        users.select("months", F.posexplode("months").alias("place", "month"))
        .select(as_rows(month_rows))
        .groupBy(month.alias("year_month"))
        .agg(
            F.count_if("is_active").alias("active_users"),
            F.count_if("is_new").alias("new_users"),
            F.count_if("is_retained").alias("retained_users"),
            F.try_divide(
                F.count_if("is_retained"), F.count_if(~F.col("is_active"))
            ).alias("retention_rate"),
        )
        .filter(F.col("active_users") > 0)
        .withColumn("year_month", month_label("year_month"))
    )


def compute_cohort_retention(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Group users into cohorts by first sign-up month and count those active in that month and each later one."""
    cohorts = (
        users.filter(is_non_empty("username") & F.col("user_created_at").isNotNull())
        .groupBy("username")
        .agg(F.min(month_number("user_created_at")).alias("cohort"))
    )
    # Add one row per user with a null month, so that the maximum count in each cohort equals its size.
    return (
        union_by_name(
            [cohorts.join(_user_months(activities).distinct(), "username"), cohorts]
        )
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
        .filter(F.col("months_since") >= 0)
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "active_users",
            (F.col("active_users") / F.col("cohort_size")).alias("retention"),
        )
    )


def compare_roles(
    entries: DataFrame, activities: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate user counts, activity and spending by role: admin, regular or unregistered."""
    # A union instead of joins needs only one shuffle and avoids fan-out from duplicate sign-ups.
    source_dfs = [
        users.select("username", F.coalesce("admin", F.lit(False)).alias("admin")),
        activities.select(
            "username",
            F.lit(1).alias("activity_count"),
            APP_VERBS.is_creation().cast("int").alias("create_count"),
            APP_VERBS.is_modification().cast("int").alias("modification_count"),
        ),
        entries.select(
            F.col("paid_by").alias("username"), F.lit(1).alias("entries_paid"), "price"
        ),
    ]
    counts = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (
            "activity_count",
            "create_count",
            "modification_count",
            "entries_paid",
        )
    ]
    role = (
        F.when(F.bool_or("admin"), "admin")
        .when(F.count("admin") > 0, "regular")
        .otherwise("unregistered")
    )
    return (
        union_by_name(source_dfs)
        .filter(is_non_empty("username"))
        .groupBy("username")
        .agg(role.alias("role"), *counts, money.total("price").alias("price"))
        .groupBy("role")
        .agg(
            F.count("*").alias("people"),
            *counts,
            money.sum_or_zero("price").alias("total_paid")
        )
    )


def estimate_rolling_active_users(activities: DataFrame) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows for each day with activity.

    Activities are aggregated into one HyperLogLog sketch per day, so usernames are never shuffled.
    """
    days_back = F.col("days_back")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(days_back < days, F.col("sketch")))
        ).alias(name)
        for name, days in TRAILING_DAYS.items()
    )
    return (
        filter_timed_user_activities(activities)
        .groupBy(cast_to_date("activity_created_at").alias("day"))
        .agg(F.hll_sketch_agg("username", SKETCH_PRECISION).alias("sketch"))
        .withColumn(
            "days_back",
            F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS.values()) - 1))),
        )
        .groupBy(F.date_add("day", days_back).alias("date"))
        .agg(F.bool_or(days_back == 0).alias("is_active_day"), *estimates)
        .filter("is_active_day")
        .drop("is_active_day")
    )


def monthly_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Count active, new and retained users per month.

    A user is active if they have any activity with a username and timestamp. New users have no earlier
    activity, and retained users were also active in the previous month. The retention rate is retained
    users divided by the previous month's active users, or null if there were none.
    """
    return compute_monthly_active_users(Silver(spark, source).activities_with_repeats)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for each sign-up cohort.

    A user's cohort is the month of their first sign-up. Returns one row per cohort and month offset with at
    least one active user. Users who return after a period of inactivity are counted again.
    """
    silver = Silver(spark, source)
    return compute_cohort_retention(silver.users, silver.activities_with_repeats)


def admin_vs_regular(spark: SparkSession, source: str) -> DataFrame:
    """Compare activity and spending across admin, regular and unregistered users.

    Returns one row per role. A user is an admin if any of their sign-ups has the admin flag, and ``unregistered``
    if they have activities or payments but no sign-up. Duplicate sign-ups do not cause double counting.
    """
    silver = Silver(spark, source)
    return compare_roles(silver.entries, silver.activities, silver.users)


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every day, to within about 1%.

    Returns one row per day with activity, with distinct user counts over trailing 1-, 7- and 30-day windows.
    Daily sketches are merged, so the activity log is scanned once and usernames are never shuffled.
    """
    return estimate_rolling_active_users(Silver(spark, source).activities_with_repeats)
