"""Land the app's documents as JSON Lines, partitioned by collection, with sensitive fields removed."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.documents import drop_json_fields
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.sources.exports import read_exported_documents
from tallyhouse.sources.warehouse import Warehouse

COLLECTIONS = ("users", "entries", "activities", "reminders")
SECRET_FIELDS = ("_id", "password")


class LandingZone:
    """A warehouse's landing directories. Files hold one document per line so they stay splittable."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._root = f"{warehouse.root}/landing.json"

    def path(self, collection: str) -> str:
        if not re.fullmatch(r"[\w-]+", collection):
            raise ValueError(f"{collection!r} cannot name a landing folder.")
        return f"{self._root}/collection={collection}"

    def replace(self, collections: Sequence[str], export_df: DataFrame) -> None:
        """Overwrite the given collections with their well-formed JSON objects in a single pass."""
        sanitized_df = drop_json_fields(
            export_df.filter(F.col("collection").isin(*collections)), SECRET_FIELDS
        )
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear every target first.
        empty_df = export_df.select("body").limit(0)
        paths = [self.path(collection) for collection in collections]
        run_concurrently(
            self._spark, lambda path: empty_df.write.mode("overwrite").text(path), paths
        )
        # Write as text to preserve the original formatting of every field and number.
        sanitized_df.write.save(
            self._root,
            "text",
            "overwrite",
            "collection",
            partitionOverwriteMode="dynamic",
        )

    def read(self, collection: str) -> DataFrame:
        """Read a collection's landed documents into a single ``body`` column."""
        return self._spark.read.schema("body string").text(self.path(collection))


def land_collections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    collections: Sequence[str] | None = COLLECTIONS,
) -> DataFrame:
    """Write each collection to its landing directory and return document counts per collection.

    ``_id`` and ``password`` are dropped before writing. A body that is not a single well-formed JSON object
    is counted as rejected, and a collection with no landed documents is reported as skipped.
    """
    if not collections:
        raise ValueError("No collections are configured for landing.")
    collections = list(dict.fromkeys(collections))
    export_df = read_exported_documents(spark, source)
    landing = LandingZone(Warehouse.for_output(spark, target))
    landing.replace(collections, export_df)

    source_counts_df = (
        export_df.filter(F.col("collection").isin(collections))
        .groupBy("collection")
        .count()
    )
    landed_count_dfs = (
        landing.read(name).agg(
            F.lit(name).alias("collection"), F.count("*").alias("landed")
        )
        for name in collections
    )
    return (
        union_by_name(
            [source_counts_df.toDF("collection", "offered"), *landed_count_dfs]
        )
        .groupBy("collection")
        .agg(
            F.when(F.sum("landed") > 0, "success").otherwise("skipped").alias("status"),
            F.sum("landed").alias("count"),
            (F.zeroifnull(F.sum("offered")) - F.sum("landed")).alias("rejected"),
        )
    )
