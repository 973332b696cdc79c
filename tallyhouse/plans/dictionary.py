"""Build a data dictionary of the silver and gold tables for dashboard authors."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import (
    CALENDAR,
    CLEANED_TABLES,
    DATA_DICTIONARY,
    GOLD_TABLES,
    WIDE,
    Table,
)
from tallyhouse.glossary import get_column_description
from tallyhouse.operators.reshape import as_rows, create_literal_df, union_by_name
from tallyhouse.plans.stored import read_or_build_tables
from tallyhouse.sources.scratch import Scratch, tidy
from tallyhouse.sources.warehouse import Warehouse

PROFILED_TABLES = (*CLEANED_TABLES, WIDE, *GOLD_TABLES)

_RANGED_TYPES = ("int", "bigint", "decimal", "date")
_UNCOUNTED_TYPES = ("double", "array")


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute per-column statistics from unpivoted cells, shuffled by column id and value."""
    fields = {
        dtype: F.col(name) for name, dtype in cells.drop("number", "copies").dtypes
    }
    is_null = reduce(and_, (value.isNull() for value in fields.values()))
    range_fields = [
        value for dtype, value in fields.items() if dtype.startswith(_RANGED_TYPES)
    ] or [F.lit(None)]
    value_counts = cells.groupBy("number", *fields.values()).agg(
        F.sum("copies").alias("copies")
    )
    return value_counts.groupBy("number").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(is_null, F.col("copies"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.length(fields.get("string", F.lit(None)))).alias("max_length"),
        F.coalesce(*(F.min(value).cast("string") for value in range_fields)).alias(
            "min_value"
        ),
        F.coalesce(*(F.max(value).cast("string") for value in range_fields)).alias(
            "max_value"
        ),
    )


def _split_column_groups(df: DataFrame) -> list[DataFrame]:
    """Split a table into column groups, each with a ``copies`` column holding the row weight.

    Most columns of the wide table are calendar attributes with few distinct combinations, so they are pre-aggregated.
    """
    if not CALENDAR.columns.keys() <= set(df.columns):
        return [df.withColumn("copies", F.lit(1))]
    calendar_counts = df.groupBy(*CALENDAR.columns).agg(F.count("*").alias("copies"))
    return [calendar_counts, df.drop(*CALENDAR.columns).withColumn("copies", F.lit(1))]


def _get_shuffle_group(table: Table, dtype: str) -> str:
    """Return the shuffle group for a table's columns of type ``dtype``. Columns in a group also share a scan.

    Free text uses most of a task's memory, so it gets its own group. Strings in gold tables are only short keys.
    """
    if table in GOLD_TABLES:
        return "gold"
    return "text" if dtype == "string" else table.name


def _unpivot_cells(
    table: Table, df: DataFrame, column_ids: dict[str, int]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each shuffle group with its unpivoted cells: a column id, and the value in a field named after its type.

    The fields for other types are null. Values of ``_UNCOUNTED_TYPES`` are reduced to a non-null indicator.
    """
    columns_by_group = defaultdict(list)
    for name, dtype in df.drop("copies").dtypes:
        value = F.col(name)
        if dtype.startswith(_UNCOUNTED_TYPES):
            dtype, value = "boolean", F.when(value.isNotNull(), True)
        columns_by_group[_get_shuffle_group(table, dtype)].append(
            (column_ids[name], dtype, value)
        )
    for shuffle_group, columns in columns_by_group.items():
        null_fields = {dtype: F.lit(None).cast(dtype) for _, dtype, _ in columns}
        records = (
            {"number": column_id, **null_fields, dtype: value}
            for column_id, dtype, value in columns
        )
        yield shuffle_group, df.select(as_rows(records), "copies")


def build_data_dictionary(tables: dict[Table, DataFrame]) -> DataFrame:
    """Build the data dictionary rows. Each column is read once and profiled in its native type."""
    columns, cells_by_group = [], defaultdict(list)
    for table, df in tables.items():
        column_ids = {
            name: column_id for column_id, name in enumerate(df.columns, len(columns))
        }
        for column_group in _split_column_groups(df):
            for shuffle_group, cells in _unpivot_cells(table, column_group, column_ids):
                cells_by_group[shuffle_group].append(cells)
        for name, dtype in df.dtypes:
            metadata = dict(
                table_name=table.name,
                column_name=name,
                data_type=dtype,
                description=get_column_description(table, name),
            )
            columns.append(
                dict(
                    metadata,
                    number=column_ids[name],
                    is_counted=not dtype.startswith(_UNCOUNTED_TYPES),
                )
            )
    profiles = union_by_name(
        profile_columns(union_by_name(dfs)) for dfs in cells_by_group.values()
    )
    return (
        create_literal_df(profiles.sparkSession, columns)
        .join(profiles, "number", "left")
        .fillna(0, ["row_count", "null_count"])
        .withColumn(
            "distinct_count",
            F.when(F.col("is_counted"), F.zeroifnull("distinct_count")),
        )
        .select(*DATA_DICTIONARY.columns)
    )


@tidy
def data_dictionary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the data dictionary with the type, description and profile of each silver, wide and gold column.

    Returns one row per column with its null count and, depending on its type, its exact distinct count and
    its maximum length or min and max values. Tables are profiled as stored in ``source``, and missing tables
    are built temporarily.
    """
    with Scratch(spark, "dictionary") as scratch:
        dictionary_df = build_data_dictionary(
            read_or_build_tables(spark, source, PROFILED_TABLES, scratch)
        )
        return Warehouse.for_output(spark, target).replace(
            DATA_DICTIONARY, dictionary_df
        )
