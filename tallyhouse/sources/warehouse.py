"""File-based storage for catalog tables."""

import logging
import time
from collections.abc import Collection, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import AUDIT_COLUMNS, Table
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

STREAM_MARKER = "_STREAMED"
# Markers left in a directory after a batch write completes or a stream commits files.
_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata", STREAM_MARKER)


class IncompleteTableError(RuntimeError):
    """Raised when a table's initial write was interrupted or is still running, so rows may be missing."""


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add the load timestamp and user, unless ``df`` already has them from an upstream layer."""
    if AUDIT_COLUMNS.keys() <= set(df.columns):
        return df
    return df.withColumns(
        {"created_at": F.current_timestamp(), "created_by": F.current_user()}
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast and reorder the columns of ``df`` to match the table's schema, resolving them by name.

    Decimals are rounded to their declared scale and missing columns are filled with nulls.
    Undeclared columns raise an error, because their values would be lost.
    """
    df = with_audit_columns(df) if table.audited else df
    schema = table.stored_columns
    input_columns = set(df.columns)
    if undeclared_columns := sorted(input_columns - schema.keys()):
        raise ValueError(
            f"{table.name} does not declare {', '.join(undeclared_columns)}"
        )
    source_exprs = {
        name: f"`{name}`" if name in input_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def partition_filter(table: Table, partitions: Collection) -> Column:
    """Build a predicate for rows in the given partitions. ``None`` selects the null partition."""
    column = F.col(table.partitioned_by)
    in_partitions = column.isNotNull() & column.isin(
        [value for value in partitions if value is not None]
    )
    return in_partitions | column.isNull() if None in partitions else in_partitions


def collect_partition_values(table: Table, df: DataFrame) -> set:
    """Collect the distinct partition values in ``df``: at most one per partition directory."""
    return {value for (value,) in df.select(table.partitioned_by).distinct().collect()}


class Warehouse:
    """Tables stored as ``<root>/<table name>.<format>``, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format

    @classmethod
    def for_output(cls, spark: SparkSession, target: str | None) -> Self:
        """Return the warehouse at ``target``, or a new, empty one in scratch storage if no target is given."""
        return cls(spark, target or new_scratch_path(spark, "output"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.{self.file_format}"

    def path_to_append(self, table: Table) -> str:
        """Return the path for appends. Raise for a full-refresh table, as Spark would read only the appended files."""
        if files.exists(self.spark, f"{self.path(table)}/_SUCCESS"):
            raise ValueError(
                f"{self.path(table)} is kept by full refreshes and cannot be appended to."
            )
        return self.path(table)

    def exists(self, table: Table) -> bool:
        return (
            files.exists(self.spark, self.path(table))
            or self._moved_aside(table) is not None
        )

    def is_complete(self, table: Table) -> bool:
        """Return whether the table exists and is not just the partial output of an interrupted write."""
        path = self.path(table)
        marker_checks = (
            files.exists(self.spark, f"{path}/{name}") for name in _COMMIT_MARKERS
        )
        is_staged = self._moved_aside(table) is not None
        return (
            is_staged
            or files.exists(self.spark, path)
            and (files.is_file(self.spark, path) or any(marker_checks))
        )

    def refresh_id(self, table: Table) -> str | None:
        """Return an id that changes with each full refresh, or ``None`` for an append-only table."""
        if not files.exists(self.spark, f"{self.path(table)}/_SUCCESS"):
            return None
        oldest_path = F.min_by("path", F.struct("modified_at", "path"))
        return self.data_files(table).agg(F.sha1(oldest_path)).first()[0]

    def data_files(self, table: Table) -> DataFrame:
        """List the ``path``, ``length`` and ``modified_at`` of the table's files without opening them."""
        files_df = self.spark.read.load(
            self.path(table), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            "path", "length", F.col("modificationTime").alias("modified_at")
        )

    def read(self, table: Table, audit: bool = False) -> DataFrame:
        """Read the table, including its audit columns if ``audit`` is set.

        Raises :class:`IncompleteTableError` if the initial write did not finish. If read as empty, such a
        table would pass every data quality rule and then empty all downstream tables.
        """
        if staging_path := self._moved_aside(table):
            return self._load(table, staging_path, audit)
        if self._is_unfinished(table):
            raise IncompleteTableError(
                f"{self.path(table)} was not written to the end; refresh it first."
            )
        return self._load(table, self.path(table), audit)

    def read_files(self, table: Table, paths: list[str]) -> DataFrame:
        """Read a subset of the table's :meth:`data_files`."""
        return self._load(table, paths)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table)
        )

    def read_stream(
        self, table: Table, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the table's files as a stream, including audit columns."""
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The file stream source requires a directory or glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(table.ddl).format(self.file_format)
        return reader.options(**(options or {})).load(path, recursiveFileLookup=True)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and return the written rows. ``df`` may read from the same table.

        Even if the job is interrupted, readers see either all old rows or all new rows. If the table already
        exists, the new rows are first written to a staging path, which serves reads until they are copied over.
        """
        path = self.path(table)
        active_staging_path = self._moved_aside(table)
        if not active_staging_path and not files.exists(self.spark, path):
            self._write(table, df, path)
            return self._load(table, path)
        commit_flags = self._side_paths(table)
        staging_path = next(
            candidate for candidate in commit_flags if candidate != active_staging_path
        )
        commit_flags[staging_path].clear()
        self._write(table.unpartitioned, df, staging_path)
        commit_flags[staging_path].set()
        if active_staging_path:
            commit_flags[active_staging_path].clear()
        self._write(table, self._load(table, staging_path, audit=True), path)
        commit_flags[staging_path].clear()
        self._write(
            table.unpartitioned, create_empty_df(self.spark, table), staging_path
        )
        return self._load(table, path)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        An unpartitioned table is treated as a single partition.
        """
        self._write(table, df, self.path(table), scope="dynamic")
        # Spark does not write a _SUCCESS marker for dynamic partition overwrites.
        files.touch(self.spark, f"{self.path(table)}/_SUCCESS")

    def empty_partition(self, table: Table, partition: str | None) -> None:
        """Truncate one partition, which :meth:`replace_partitions` cannot do."""
        partition_dir = f"{table.partitioned_by}={'__HIVE_DEFAULT_PARTITION__' if partition is None else partition}"
        empty_df = conform_to_schema(create_empty_df(self.spark, table), table).drop(
            table.partitioned_by
        )
        empty_df.write.save(
            f"{self.path(table)}/{partition_dir}", self.file_format, "overwrite"
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table, leaving existing files unchanged."""
        self._write(table, df, self.path(table), mode="append")

    def append_batch(
        self, table: Table, df: DataFrame, batch_id: int | str
    ) -> DataFrame:
        """Append a batch idempotently and return the written rows. A committed batch is not rewritten."""
        path = f"{self.path_to_append(table)}/batch={batch_id}"
        if not files.exists(self.spark, f"{path}/_SUCCESS"):
            conform_to_schema(df, table).write.save(path, self.file_format, "overwrite")
            logger.info("Appended %s", path)
        return self._load(table, path)

    def _side_paths(self, table: Table) -> dict[str, files.FlagFile]:
        """Map the two staging paths to their commit flags. One may still be active after an interrupted refresh."""
        paths = (f"{self.root}/_refreshing/{table.name}.{slot}" for slot in (1, 2))
        return {path: files.FlagFile(self.spark, f"{path}.is-whole") for path in paths}

    def _moved_aside(self, table: Table) -> str | None:
        """Return the active staging path if a refresh has not finished copying it to the table's path."""
        if not files.exists(self.spark, f"{self.root}/_refreshing"):
            return None
        return next(
            (path for path, flag in self._side_paths(table).items() if flag.is_set()),
            None,
        )

    def _is_unfinished(self, table: Table) -> bool:
        # External tools may not write commit markers, so a missing marker alone does not imply a partial write.
        if not self.exists(table) or self.is_complete(table):
            return False
        path = self.path(table)
        return files.exists(self.spark, f"{path}/_temporary") or files.is_empty(
            self.spark, path
        )

    def _load(
        self, table: Table, path: str | list[str], audit: bool = False
    ) -> DataFrame:
        df = self.spark.read.schema(table.ddl).format(self.file_format).load(path)
        return df.selectExpr(
            *(
                f"`{name}`"
                for name in (table.stored_columns if audit else table.columns)
            )
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        path: str,
        mode: str = "overwrite",
        scope: str = "static",
    ) -> None:
        df = conform_to_schema(df, table)
        if table.partitioned_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.hint("rebalance", table.partitioned_by)
        start_time = time.monotonic()
        writer = df.write.option("partitionOverwriteMode", scope)
        writer.save(path, self.file_format, mode, table.partitioned_by)
        logger.info("Wrote %s in %.1f s", path, time.monotonic() - start_time)
