"""Joins that handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` with null-safe equality on ``keys``, which may be skewed in ``df``.

    The lookup table can be any size: Spark broadcasts it if it is small, and otherwise splits skewed
    partitions of ``df`` across tasks. That skew-join optimization only applies when the join has its
    own shuffles. A plain equi-join shares them with any upstream or downstream aggregation on the
    same keys, whereas a null-safe join never does. Null keys also match each other; filter them out
    of ``lookup_df`` if they must not.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join_with_counts(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, total_rows: int
) -> DataFrame:
    """Run an inner :func:`lookup_join`, using precomputed row counts to broadcast the hot keys.

    ``lookup_df`` must be materialized, with one row per key and its row count out of ``total_rows`` in ``count_col``.
    A key is hot if it has over half the rows of an average partition, so there are fewer hot keys than twice the
    partition count. Their lookup rows are broadcast, which avoids shuffling the matching rows of ``df``.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = lookup_df.filter(F.col(count_col) * (2 * num_partitions) > total_rows)
    if hot_keys.isEmpty():
        return lookup_join(df, lookup_df, key, how="inner")
    unskewed_df = lookup_join(df, F.broadcast(hot_keys), key, how="left_anti")
    return lookup_join(unskewed_df, lookup_df, key, how="inner").unionByName(
        lookup_join(df, F.broadcast(hot_keys), key, how="inner")
    )
