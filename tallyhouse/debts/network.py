"""Graph analysis of expense shares: circles, households, debt cycles and creditor ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.debts.shares import explode_members, compute_net_debts
from tallyhouse.graphs.communities import detect_communities
from tallyhouse.graphs.components import connected_components
from tallyhouse.graphs.loops import strongly_connected_components
from tallyhouse.graphs.rank import page_rank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import tidy

RANK_PASSES, RANK_DAMPING = 20, 0.85
# Minimum fraction of a user's connections that must be within a household for the user to belong to it.
MIN_ATTACHMENT = 0.4


def _build_edges(shares: DataFrame) -> DataFrame:
    return shares.selectExpr("debtor AS src", "creditor AS dst", "share AS weight")


def _build_debt_edges(shares: DataFrame) -> DataFrame:
    return _build_edges(compute_net_debts(shares).filter(F.col("share") > 0))


def _label_groups(members: DataFrame, prefix: str) -> DataFrame:
    groups = members.groupBy("component").agg(
        F.min("node").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return (
        lookup_join(members, groups, "component")
        .drop("component")
        .withColumnRenamed("node", "username")
    )


def find_circle_members(shares: DataFrame) -> DataFrame:
    """Return each user's circle ID (its smallest username in code-point order) and circle size."""
    return _label_groups(connected_components(_build_edges(shares)), "circle")


def find_cycle_members(shares: DataFrame) -> DataFrame:
    """Assign each user in the net debt graph to a strongly connected component."""
    return _label_groups(
        strongly_connected_components(_build_debt_edges(shares)), "loop"
    )


def compute_creditor_scores(
    shares: DataFrame, iterations: int = RANK_PASSES
) -> DataFrame:
    """Compute each user's PageRank on the net debt graph, weighted by amount."""
    return page_rank(
        _build_debt_edges(shares), iterations, RANK_DAMPING
    ).withColumnRenamed("node", "username")


def find_household_members(
    shares: DataFrame, min_attachment: float = MIN_ATTACHMENT
) -> DataFrame:
    """Return each user's household ID (its smallest username in code-point order) and household size.

    Users are clustered by how often they share expenses, regardless of amount, so occasional visits don't
    merge households. A shared account that serves many households becomes a single-member household.
    """
    household = F.struct(
        "component",
        F.when(F.col("attachment") < min_attachment, F.col("node")).alias("loner"),
    )
    return _label_groups(
        detect_communities(_build_edges(shares)).select(
            "node", household.alias("component")
        ),
        "household",
    )


@tidy
def expense_circles(spark: SparkSession, source: str) -> DataFrame:
    """Group users into circles, the connected components of the shared expense graph.

    No debt spans two circles, so each can be settled independently. Returns one row per user with the
    circle's size and ID (its smallest username in code-point order). Path length is not limited.
    """
    return find_circle_members(explode_members(spark, source))


@tidy
def debt_loops(spark: SparkSession, source: str) -> DataFrame:
    """Find groups with circular net debts, some of which could be cancelled without any payment.

    Groups are strongly connected components: every member owes every other, directly or transitively.
    Returns one row per user who owes or is owed a net debt, with the group's size and smallest username.
    A user who is not on any cycle forms a single-member group.
    """
    return find_cycle_members(explode_members(spark, source))


def creditor_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score each user's importance as a creditor using PageRank on the net debt graph.

    Runs 20 iterations with a damping factor of 0.85, weighting edges by amount. A high score means being
    owed large amounts by users who are themselves owed large amounts. Scores sum to 1.
    """
    return compute_creditor_scores(explode_members(spark, source))


@tidy
def household_communities(spark: SparkSession, source: str) -> DataFrame:
    """Infer households by community detection, even when visitors and shared accounts link them.

    The app does not record households, so users are grouped with those they share expenses with most often.
    Returns one row per user, with the household's smallest username in code-point order as its ID. An
    account that serves many households, such as a canteen's, forms its own household.
    """
    return find_household_members(explode_members(spark, source))
