"""Raw data profiling, to surface values that loading and cleaning would drop or set to null."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.bronze.landing import SECRET_FIELDS
from tallyhouse.catalog import (
    BRONZE_TABLES,
    DECLARED_WIDTHS,
    DEFAULT_WIDTH,
    SOURCE_DOCS,
    Table,
)
from tallyhouse.functions.documents import field_text, json_type, with_json_fields
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.silver.cleaning import PARSERS
from tallyhouse.sources.inputs import open_table_source


def _aggregate_per_column(
    df: DataFrame,
    table: Table,
    columns: Iterable[str],
    build_metrics: Callable[[str], list[Column]],
) -> DataFrame:
    """Return one row of metrics per column, computed in a single pass."""
    profiles = (
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            *build_metrics(name)
        )
        for name in columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def profile_parseability(df: DataFrame, table: Table) -> DataFrame:
    """Count the null, blank, parseable and unparseable values in each bronze column that has a parser."""

    def build_metrics(name: str) -> list[Column]:
        text = F.col(name)
        parseable_count = F.count(F.when(text != "", PARSERS[table][name](text)))
        return [
            F.count_if(text.isNull()).alias("null_count"),
            F.count_if(text == "").alias("blank_count"),
            parseable_count.alias("readable_count"),
            (F.count_if(text != "") - parseable_count).alias("unreadable_count"),
        ]

    return _aggregate_per_column(df, table, PARSERS[table], build_metrics)


def profile_widths(df: DataFrame, table: Table) -> DataFrame:
    """Return each bronze column's maximum length and the number of values that exceed its declared width."""

    def build_metrics(name: str) -> list[Column]:
        declared_width = DECLARED_WIDTHS.get(name, DEFAULT_WIDTH)
        return [
            F.lit(declared_width).alias("declared_width"),
            F.max(F.length(name)).alias("max_length"),
            F.count_if(F.length(name) > declared_width).alias("too_long_count"),
        ]

    return _aggregate_per_column(df, table, table.columns, build_metrics)


def profile_field_types(source_docs: DataFrame) -> DataFrame:
    """Count documents by collection, top-level field and JSON type, along with those missing the field."""
    # Append a null sentinel field to each document so that a single pass counts both documents and fields.
    fields = F.array_append(
        F.array_except("field_names", F.lit(list(SECRET_FIELDS))),
        F.lit(None).cast("string"),
    )
    type_counts = (
        with_json_fields(source_docs.select("collection", "body"))
        .withColumn("field", F.explode_outer(fields))
        .groupBy(
            "collection",
            "field",
            json_type(field_text(F.col("field"))).alias("json_type"),
        )
        .agg(F.count("*").alias("doc_count"))
    )
    collection_totals = type_counts.groupBy("collection").agg(
        F.max("doc_count").alias("documents")
    )
    present_count = F.sum("doc_count").over(Window.partitionBy("collection", "field"))
    return (
        lookup_join(type_counts, collection_totals, "collection")
        .withColumn(
            "missing_count",
            F.when(F.col("field").isNotNull(), F.col("documents") - present_count),
        )
        .filter(F.col("missing_count").isNotNull())
        .drop("documents")
    )


def parse_failure_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count parse successes and failures for each bronze column that cleaning converts.

    Cleaning sets malformed text to null instead of failing, so this profile exposes the loss. Returns one
    row per column, with every bronze value counted as null, blank, parseable or unparseable.
    """
    bronze = open_table_source(spark, source)
    return union_by_name(
        profile_parseability(bronze.read(table), table) for table in BRONZE_TABLES
    )


def declared_width_check(spark: SparkSession, source: str) -> DataFrame:
    """Find bronze values that exceed their declared column width and would be rejected by a database.

    Returns one row per bronze column, with its declared width, maximum length and the number of values that
    exceed the width. Lengths are in characters, including whitespace.
    """
    bronze = open_table_source(spark, source)
    return union_by_name(
        profile_widths(bronze.read(table), table) for table in BRONZE_TABLES
    )


def document_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile the fields and JSON types of exported documents to detect schema drift before loading.

    Fields that the app adds, drops or retypes appear here first. Returns one row per collection, top-level
    field and type, with counts of matching documents and of documents missing the field entirely. Secret
    fields and malformed documents are excluded.
    """
    return profile_field_types(open_table_source(spark, source).read(SOURCE_DOCS))
