"""Basic operations on edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a ``node`` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def relabel_edges(edges: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Relabel ``src`` and ``dst`` using ``id_mapping``, a lookup table of (old ID, new ID) rows."""
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(edges, id_mapping.toDF(endpoint, "_new"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("_new", endpoint)
        )
    return edges
