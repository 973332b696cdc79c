"""Streaming deduplication backed by a table instead of a state store.

App records can arrive weeks late and must not be dropped, so a watermark could never evict state.
However, a row's duplicates and related rows share its event time. The table is therefore partitioned
by day, and each micro-batch reads only the partitions its rows belong to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import Table
from tallyhouse.functions.dates import cast_to_date
from tallyhouse.operators.joins import lookup_join
from tallyhouse.silver.cleaning import count_copies
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import STREAM_MARKER, Warehouse, conform_to_schema

# Number of hash partitions for rows with no event time.
UNDATED_PARTITIONS = 16


class DeduplicationStore:
    """A table of distinct rows, partitioned as ``day=<event date>/batch=<batch ID>``."""

    def __init__(self, warehouse: Warehouse, table: Table, time: str):
        self._spark = warehouse.spark
        self._format = warehouse.file_format
        self._path = warehouse.path_to_append(table)
        self._table, self._time = table, time

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows not seen in any earlier batch. This operation is idempotent.

        Returns all stored rows in the batch's day partitions, with ``is_new`` flagging those this batch added.
        """
        with Scratch(self._spark, "arrived") as scratch:
            distinct_df = count_copies(
                conform_to_schema(batch_df, self._table), self._time
            ).drop("copies")
            # The collected set is bounded: two-digit years cover at most 36,525 days.
            incoming_df, days = scratch.store_and_measure(
                distinct_df.withColumn("day", self._day()), F.collect_set("day")
            )
            existing_df = (
                self._read(days)
                .filter(F.col("batch") < batch_id)
                .select(*self._table.columns)
            )
            new_df = lookup_join(
                incoming_df, existing_df, *self._table.columns, how="left_anti"
            ).withColumn("batch", F.lit(batch_id))
            writer = new_df.hint("rebalance", "day").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.save(self._path, self._format, "overwrite", ["day", "batch"])
        files.touch(self._spark, f"{self._path}/{STREAM_MARKER}")
        return (
            self._read(days)
            .withColumn("is_new", F.col("batch") == batch_id)
            .drop("day", "batch")
        )

    def _day(self) -> Column:
        hash_bucket = F.pmod(
            F.xxhash64(*self._table.columns), F.lit(UNDATED_PARTITIONS)
        )
        return F.coalesce(
            cast_to_date(self._time).cast("string"),
            F.concat(F.lit("none-"), hash_bucket),
        )

    def _read(self, days: list[str]) -> DataFrame:
        schema = f"{self._table.ddl}, day string, batch bigint"
        partitions = files.list_child_names(self._spark, self._path).intersection(
            f"day={day}" for day in days
        )
        reader = self._spark.read.schema(schema).format(self._format)
        if not partitions:
            return reader.load([])
        return reader.load(
            [f"{self._path}/{partition}" for partition in partitions],
            basePath=self._path,
        )
