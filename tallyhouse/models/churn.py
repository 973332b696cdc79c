"""Predict user churn from historical activity."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import cast_to_date, shift_month
from tallyhouse.models.store import save_model
from tallyhouse.silver.subsets import filter_timed_user_activities
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.scratch import Scratch, materialize, tidy
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "user_churn"
SCORING_MONTH = date(2025, 10, 1)
# A user has churned if they were active in the observation window but not in the outcome window that follows.
OBSERVED_MONTHS, OUTCOME_MONTHS = 3, 2
RECENT_DAYS = 30

FEATURES = ("idle", "active", "recently_active", "missed")


def build_user_snapshots(active_days: DataFrame, month: date) -> DataFrame:
    """Build features as of the start of ``month`` and a ``churned`` label for each recently active user.

    ``active_days`` has one row per ``username`` and ``day``. Features use only data from before ``month``.
    """
    start, cutoff, end = (
        shift_month(month, offset) for offset in (-OBSERVED_MONTHS, 0, OUTCOME_MONTHS)
    )
    day = F.col("day")
    days_ago = F.when(day < cutoff, F.datediff(F.lit(cutoff), day))
    idle_days = F.min(days_ago)
    active_day_count = F.count(days_ago)
    activity_rate = active_day_count / (F.max(days_ago) - idle_days + RECENT_DAYS)
    return (
        active_days.filter((day >= start) & (day < end))
        .groupBy("username")
        .agg(
            F.log1p(idle_days).alias("idle"),
            F.log1p(active_day_count).alias("active"),
            F.log1p(F.count_if(days_ago <= RECENT_DAYS)).alias("recently_active"),
            # Expected active days since the last activity, given the user's historical activity rate.
            F.log1p(idle_days * activity_rate).alias("missed"),
            (F.max(day) < cutoff).alias("churned"),
        )
        .filter(F.col("idle").isNotNull())
    )


def train_churn_model(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on materialized :func:`build_user_snapshots` rows. ``label`` must contain both classes."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_df)


def churn_probability(model: PipelineModel) -> Column:
    """Return the churn probability for a :func:`build_user_snapshots` row as a native column expression."""
    regression = model.stages[-1]
    log_odds = sum(
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, regression.coefficients)
    )
    return 1 / (1 + F.exp(-(log_odds + regression.intercept)))


def score_churn(
    activities: DataFrame, month: date = SCORING_MONTH
) -> tuple[DataFrame, PipelineModel | None]:
    """Return each user's churn score as of the start of ``month`` with the actual outcome, and the model.

    The model is trained on the latest period whose outcome was fully known by then. If that period has
    no users or only one class, no model can be trained and None is returned for it. Every score is then
    the period's churn rate, or 0.5 if there is no history.
    """
    training_month = shift_month(month, -OUTCOME_MONTHS)
    days = filter_timed_user_activities(activities).select(
        "username", cast_to_date("activity_created_at").alias("day")
    )
    days = materialize(
        days.filter(
            F.col("day") >= shift_month(training_month, -OBSERVED_MONTHS)
        ).distinct(),
        "days",
    )
    labelled_df = build_user_snapshots(days, training_month).select(
        *FEATURES, F.col("churned").cast("double").alias("label")
    )
    with Scratch(activities.sparkSession, "churn") as scratch:
        training_df, churn_rate = scratch.store_and_measure(labelled_df, F.avg("label"))
        model = None if churn_rate in (None, 0, 1) else train_churn_model(training_df)
    score = (
        churn_probability(model)
        if model
        else F.lit(0.5 if churn_rate is None else churn_rate)
    )
    return (
        build_user_snapshots(days, month).select(
            "username", "churned", score.alias("churn_score")
        ),
        model,
    )


@tidy
def predict_user_churn(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    month: date = SCORING_MONTH,
) -> DataFrame:
    """Train and save a churn model, and score each recently active user's churn probability.

    Returns one row per user active in the three months before ``month``, with a score from 0 to 1 that
    uses no later data. ``churned`` is true if the user had no activity in the following two months,
    and can be used to evaluate the scores once data for those months is complete.
    """
    scores, model = score_churn(Silver(spark, source).activities_with_repeats, month)
    if model:
        save_model(Warehouse.for_output(spark, target), MODEL_NAME, model)
    return scores
