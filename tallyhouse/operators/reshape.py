"""Helpers for building, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def as_rows(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values may be columns or Python literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few records. Unlike ``createDataFrame``, this does not start a Python worker."""
    return spark.range(0, 1, 1, 1).select(as_rows(records))


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are split into chunks that are exploded in parallel."""
    num_copies = F.col(count_col)
    chunks = df.filter(num_copies > 0).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk)))
    )
    copy_indices = F.sequence(
        F.lit(1), F.least(num_copies - F.col("_done"), F.lit(chunk))
    )
    repartitioned_df = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return repartitioned_df.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_done", "_copy"
    )
