"""Weighted PageRank (Brin and Page, 1998).

Each iteration adds uniform teleport mass to every node, which then propagates along the edges. It is
therefore enough to propagate one unit of mass from each node and weight step k by the teleport mass
added k iterations before the end:

    score(node) = sum over k = 0..iterations of teleport_mass[k] * mass(node, after k steps)

Standard power iteration needs a global sum of the scores after every iteration. Here no step depends
on that sum, so several steps can reuse one shuffle of the edges.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.graphs.edges import get_nodes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.sources.scratch import Scratch

CHECKPOINT_INTERVAL = 4


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` after a fixed number of iterations from uniform scores.

    In each iteration, a node distributes a ``damping`` fraction of its score over its outgoing edges in proportion
    to their positive ``weight``. The remainder, and the entire score of dangling nodes, is redistributed uniformly.
    """
    scratch = Scratch(edges.sparkSession, "rank")
    edges = scratch.store(edges.select("src", "dst", F.col("weight").cast("double")))
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = scratch.store(
        lookup_join(edges, totals, "src").select(
            "src", "dst", (damping * F.col("weight") / F.col("total")).alias("part")
        )
    )
    checkpoints = [
        scratch.store(
            get_nodes(edges).select(
                "node", F.lit(0).alias("step"), F.lit(1.0).alias("mass")
            )
        )
    ]
    for start_step in range(0, iterations, CHECKPOINT_INTERVAL):
        batch = [checkpoints[-1].filter(F.col("step") == start_step)]
        for step in range(
            start_step, min(start_step + CHECKPOINT_INTERVAL, iterations)
        ):
            batch.append(
                _propagate_mass(batch[-1], transitions).withColumn(
                    "step", F.lit(step + 1)
                )
            )
        checkpoints.append(scratch.store(union_by_name(batch[1:])))
    scratch.release(edges, transitions)
    steps = union_by_name(checkpoints)
    teleport_mass = _compute_teleport_mass(
        dict(steps.groupBy("step").agg(F.sum("mass")).collect()), iterations
    )
    score = F.sum(F.col("mass") * F.lit(teleport_mass)[F.col("step")])
    return scratch.finish(steps.groupBy("node").agg(score.alias("score")))


def _propagate_mass(node_mass: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = lookup_join(
        transitions,
        node_mass.select(F.col("node").alias("src"), "mass"),
        "src",
        how="inner",
    )
    return contributions.groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("mass") * F.col("part")).alias("mass")
    )


def _compute_teleport_mass(
    mass_by_step: Mapping[int, float], iterations: int
) -> list[float]:
    """Return the per-node teleport mass that makes the scores sum to 1 in each iteration, latest first."""
    teleport_mass: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            amount * mass_by_step.get(steps, 0.0)
            for steps, amount in enumerate(teleport_mass, start=1)
        )
        teleport_mass.insert(0, (1 - propagated) / mass_by_step.get(0, 1.0))
    return teleport_mass
