"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each operation reconnects edges to a smaller node ID, preserving connectivity without increasing the
edge count. Even a long path converges to a star around its minimum node in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import as_rows
from tallyhouse.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node ID in its component as ``component``.

    If the caller provides ``scratch``, the result is cleaned up along with its other scratch tables.
    """
    scratch = scratch or Scratch(edges.sparkSession, "components")
    canonical_edges = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    graph = scratch.store(
        canonical_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while True:
        nodes, unconverged_count = scratch.store_and_measure(
            _summarize_neighbourhoods(graph), F.count_if(~F.col("is_settled"))
        )
        if not unconverged_count:
            scratch.release(graph)
            return nodes.select("node", F.col("lowest").alias("component"))
        next_graph = scratch.store(_small_star(_large_star(graph, nodes)))
        scratch.release(graph, nodes)
        graph = next_graph


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum ID in each node's closed neighbourhood and whether the node is a star centre or leaf."""
    endpoints = as_rows(
        dict(node=F.col(endpoint), low=F.col("low")) for endpoint in ("high", "low")
    )
    is_converged = (F.min("low") == F.col("node")) | (F.count("*") == 1)
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), is_converged.alias("is_settled"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its closed neighbourhood."""
    neighbourhood_min = nodes.select(F.col("node").alias("low"), "lowest")
    return lookup_join(edges, neighbourhood_min, "low").select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )
