"""Community detection using weighted label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import as_rows, union_by_name
from tallyhouse.sources.scratch import Scratch

# Votes are scaled to integers so that their sums are independent of summation order.
VOTE_SCALE = 1_000_000


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its community (``component``) and intra-community weight share (``attachment``).

    Each row of ``edges`` adds 1 to the weight of an undirected edge. Weights are normalized by the weighted
    degree of both endpoints so that hubs do not dominate. Each iteration moves nodes to the community
    with the most votes, until no node can improve. Convergence is guaranteed because every iteration
    increases the total intra-community vote, which is a bounded integer.
    """
    scratch = Scratch(edges.sparkSession, "communities")
    weighted_edges = _normalize_edge_weights(edges, scratch)
    # Seed each label from the node's heaviest edge, so mutual nearest neighbours start in the same community.
    edge_id = F.xxhash64(F.least("node", "peer"), F.greatest("node", "peer"))
    initial_label = F.max(F.struct("vote", edge_id.alias("component")))["component"]
    labels = scratch.store(
        weighted_edges.groupBy("node").agg(initial_label.alias("component"))
    )
    while True:
        proposals, move_count = scratch.store_and_measure(
            _propose_moves(labels, weighted_edges), F.count_if(F.col("gain") > 0)
        )
        scratch.release(labels)
        if not move_count:
            scratch.release(weighted_edges)
            return proposals.select("node", "component", "attachment")
        labels = scratch.store(_apply_moves(proposals, weighted_edges))
        scratch.release(proposals)


def _normalize_edge_weights(edges: DataFrame, scratch: Scratch) -> DataFrame:
    src, dst = F.col("src"), F.col("dst")
    pairs = edges.groupBy(
        F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")
    ).count()
    adjacency = scratch.store(
        pairs.select(
            "count", as_rows([dict(node=src, peer=dst), dict(node=dst, peer=src)])
        )
    )
    degrees = adjacency.groupBy("node").agg(
        F.sum("count").cast("double").alias("node_total")
    )
    with_degrees = lookup_join(
        lookup_join(adjacency, degrees, "node"),
        degrees.toDF("peer", "peer_total"),
        "peer",
    )
    vote = F.ceil(
        VOTE_SCALE * F.col("count") / F.sqrt(F.col("node_total") * F.col("peer_total"))
    )
    normalized = scratch.store(with_degrees.select("node", "peer", vote.alias("vote")))
    scratch.release(adjacency)
    return normalized


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's current ``component``, its top-voted community (``wish``) and the vote ``gain`` of moving."""
    neighbour_votes = lookup_join(
        edges, labels.select(F.col("node").alias("peer"), "component"), "peer"
    )
    current_labels = labels.select(
        "node", "component", F.lit(0).alias("vote"), F.lit(True).alias("is_own")
    )
    candidate = F.struct("votes", "is_own", "component")
    vote_summary = (
        union_by_name([neighbour_votes, current_labels])
        .groupBy("node", "component")
        .agg(F.sum("vote").alias("votes"), (F.count("is_own") > 0).alias("is_own"))
        .groupBy("node")
        .agg(
            F.max(candidate).alias("best"),
            F.max(F.when(F.col("is_own"), candidate)).alias("current"),
            F.sum("votes").alias("all_votes"),
        )
    )
    return vote_summary.select(
        "node",
        "current.component",
        (F.col("current.votes") / F.col("all_votes")).alias("attachment"),
        F.col("best.component").alias("wish"),
        (F.col("best.votes") - F.col("current.votes")).alias("gain"),
    )


def _apply_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Apply a conflict-free subset of the proposed moves, always including the one with the highest gain.

    Two neighbours that move simultaneously gain at least as much as predicted, unless one leaves the community
    that the other is joining. In that case, the move with the lower gain is deferred.
    """
    move = F.struct(
        "gain", F.xxhash64("node").alias("lot"), "node", "component", "wish"
    )
    moves = proposals.filter(F.col("gain") > 0).select("node", move.alias("own"))
    pairs = lookup_join(
        lookup_join(edges, moves, "node", how="inner"),
        moves.toDF("peer", "other"),
        "peer",
        how="inner",
    )
    deferred = pairs.filter(
        "own < other AND (own.wish = other.component OR other.wish = own.component)"
    )
    resolved = proposals.join(
        deferred.select("node", F.lit(True).alias("waits")).distinct(), "node", "left"
    )
    new_label = F.when(F.col("waits"), F.col("component")).otherwise(F.col("wish"))
    return resolved.select("node", new_label.alias("component"))
