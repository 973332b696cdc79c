"""Strongly connected components (SCCs), computed by partitioning the graph on reachability.

Nodes are assigned IDs in pseudorandom order, then labelled with the minimum ID that reaches them and
the minimum ID they can reach. If the two labels match, the node is in the same SCC as the node with
that ID. Nodes in one SCC always share both labels, so edges between differently labelled nodes are
dropped, splitting the graph into subgraphs. Each small subgraph is solved within a single row. Larger
ones are split again in parallel; the random order makes the expected number of rounds logarithmic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.graphs.edges import get_nodes, relabel_edges
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import as_rows, union_by_name
from tallyhouse.sources.scratch import Scratch

# Maximum node count for a subgraph to be collected into a single row.
SMALL_SUBGRAPH_SIZE = 48


def strongly_connected_components(
    edges: DataFrame, small_subgraph_size: int = SMALL_SUBGRAPH_SIZE
) -> DataFrame:
    """Return each ``node`` with the ID of its strongly connected ``component``."""
    scratch = Scratch(edges.sparkSession, "loops")
    edges = scratch.store(edges.select("src", "dst"))
    node_ids = scratch.store(_assign_shuffled_ids(edges))
    remaining_edges = scratch.store(relabel_edges(edges, node_ids))
    scratch.release(edges)
    # Each node defaults to its own component unless it is found to share an SCC with a smaller ID.
    assignments = [node_ids.withColumn("component", F.col("number"))]
    is_assigned = F.col("upstream") == F.col("downstream")
    is_small = F.col("piece_size") <= small_subgraph_size
    while not remaining_edges.isEmpty():
        min_reachable = _find_min_reachable(remaining_edges, scratch)
        subgraph_edges = scratch.store(
            _filter_intra_subgraph_edges(
                remaining_edges, min_reachable.filter(~is_assigned)
            )
        )
        assignments.append(
            min_reachable.filter(is_assigned).select(
                "number", F.col("upstream").alias("component")
            )
        )
        assignments.append(_solve_small_subgraphs(subgraph_edges.filter(is_small)))
        remaining_edges = subgraph_edges.filter(~is_small).select("src", "dst")
    sccs = (
        union_by_name(assignments)
        .groupBy("number")
        .agg(F.max("node").alias("node"), F.min("component").alias("component"))
    )
    return scratch.finish(sccs.drop("number"))


def _assign_shuffled_ids(edges: DataFrame) -> DataFrame:
    # Sort within partitions after the shuffle so that IDs are deterministic across task retries.
    hash_ordered = get_nodes(edges).sortWithinPartitions(F.xxhash64("node"), "node")
    return hash_ordered.withColumn("number", F.monotonically_increasing_id())


def _find_min_reachable(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the minimum ``upstream`` and ``downstream`` ID for each node ID (``number``), including itself."""
    src = F.col("src")
    dst = F.col("dst")
    min_id = F.col("lowest")
    adjacency = edges.select(
        as_rows(
            [
                dict(forward=True, number=src, to=dst),
                dict(forward=False, number=dst, to=src),
            ]
        )
    )
    labels = scratch.store(
        adjacency.withColumn("end", F.explode(F.array("number", "to")))
        .groupBy("forward", F.col("end").alias("number"))
        .agg(F.min(F.least("number", "end")).alias("lowest"))
    )
    while True:
        # Pointer jumping: each node also reads the label of its current minimum, so long paths converge faster.
        shortcuts = labels.select(
            "forward",
            min_id.alias("number"),
            F.col("number").alias("to"),
            min_id.alias("known"),
        )
        next_labels = scratch.store(
            lookup_join(
                union_by_name([adjacency, shortcuts]), labels, "forward", "number"
            )
            .groupBy("forward", F.col("to").alias("number"))
            .agg(
                F.min(min_id).alias("lowest"),
                (F.min(min_id) < F.min("known")).alias("is_lowered"),
            )
        )
        scratch.release(labels)
        labels = next_labels
        if labels.filter("is_lowered").isEmpty():
            break
    min_reachable = labels.groupBy("number").agg(
        F.min(F.when(F.col("forward"), min_id)).alias("upstream"),
        F.min(F.when(~F.col("forward"), min_id)).alias("downstream"),
    )
    return scratch.store(min_reachable)


def _filter_intra_subgraph_edges(
    edges: DataFrame, min_reachable: DataFrame
) -> DataFrame:
    """Keep edges whose endpoints share a label pair in ``min_reachable``; that pair is the subgraph key (``piece``)."""
    nodes = min_reachable.select(
        "number", F.struct("upstream", "downstream").alias("piece")
    )
    out_edges = lookup_join(edges, nodes.toDF("src", "piece"), "src", how="inner")
    internal_edges = lookup_join(
        out_edges, nodes.toDF("dst", "piece"), "dst", "piece", how="inner"
    )
    return lookup_join(
        internal_edges,
        nodes.groupBy("piece").agg(F.count("*").alias("piece_size")),
        "piece",
    )


def _solve_small_subgraphs(edges: DataFrame) -> DataFrame:
    """Find SCCs in small subgraphs using Warshall's transitive closure: nodes in one SCC have equal reachable sets."""
    nodes, reachable = F.col("nodes"), F.col("reach")

    def get_initial_reachable(node: Column) -> Column:
        return F.array_union(
            F.array(node), F.filter("arcs", lambda edge: edge.src == node).dst
        )

    def extend_closure(acc: Column, pivot: Column) -> Column:
        def extend_targets(targets: Column) -> Column:
            return F.when(
                F.array_contains(targets, nodes[pivot]),
                F.array_union(targets, acc[pivot]),
            ).otherwise(targets)

        return F.transform(acc, extend_targets)

    closure = F.aggregate(
        F.sequence(F.lit(0), F.array_size(nodes) - 1),
        F.transform(nodes, get_initial_reachable),
        extend_closure,
    )
    return (
        edges.groupBy("piece")
        .agg(
            F.sort_array(F.collect_set("src")).alias("nodes"),
            F.collect_set(F.struct("src", "dst")).alias("arcs"),
        )
        .select(
            nodes,
            F.transform(closure, lambda targets: F.sort_array(targets)).alias("reach"),
        )
        .select("*", F.posexplode(nodes).alias("place", "number"))
        .select(
            "number",
            nodes[F.array_position(reachable, reachable[F.col("place")]) - 1].alias(
                "component"
            ),
        )
    )
