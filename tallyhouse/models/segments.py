"""Segment users by their shares of visit, create and modify actions."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.activity import APP_VERBS
from tallyhouse.functions.text import is_non_empty
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.scratch import materialize, tidy

NUM_SEGMENTS = 3
MIN_ACTIVITIES = 10
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
SHARE_COLUMNS = dict(
    visit_share="visit_count",
    create_share="create_count",
    modification_share="modification_count",
)


def compute_action_shares(
    activities: DataFrame, min_activities: int = MIN_ACTIVITIES
) -> DataFrame:
    """Compute the visit, create and modification shares of each user with at least ``min_activities`` activities."""
    return (
        activities.filter(is_non_empty("username"))
        .groupBy("username")
        .agg(*APP_VERBS.counts())
        .filter(F.col("activity_count") >= min_activities)
        .select(
            "username",
            *(
                (F.col(count) / F.col("activity_count")).alias(share)
                for share, count in SHARE_COLUMNS.items()
            )
        )
    )


def with_segment(shares_df: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` to the output of :func:`compute_action_shares`, numbered from 0 by descending visit share."""
    shares_df = materialize(shares_df, "segments")
    if shares_df.isEmpty():
        return shares_df.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(shares_df)

    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles fewer distinct points than clusters.
        return KMeans(k=segments, seed=seed, solver="row").fit(features_df)

    model = min(
        run_concurrently(shares_df.sparkSession, fit, SEEDS),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids, reverse=True).index(centroid) for centroid in centroids]
    )
    return model.transform(features_df).select(
        *shares_df.columns, segment_ids[F.col("prediction")].alias("segment")
    )


@tidy
def segment_users(
    spark: SparkSession, source: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster users into segments (three by default) by their shares of visit, create and modify actions.

    Returns one row per user with ten or more activities, with the three shares and the segment assigned
    by k-means. Segments are numbered by descending visit share.
    """
    return with_segment(
        compute_action_shares(Silver(spark, source).activities), segments
    )
