"""Entry point for the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bronze.loading import (
    LOADED_COLLECTIONS,
    land_collections,
    load_bronze_table,
)
from tallyhouse.catalog import BRONZE_TABLES
from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans.summary import row_counts
from tallyhouse.sources.warehouse import Warehouse


def run_bronze(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Land the users, expenses and activities from an export, and refresh the three bronze tables.

    An empty collection raises an error and leaves all three tables unchanged.
    """
    bronze = Warehouse.for_output(spark, target)
    land_collections(source, bronze, LOADED_COLLECTIONS)
    run_concurrently(
        spark,
        lambda collection: load_bronze_table(bronze, collection),
        LOADED_COLLECTIONS,
    )
    return row_counts(bronze.read, BRONZE_TABLES)
