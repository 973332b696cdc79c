"""Scratch space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive a lost
executor, and a plan that reads them starts afresh, with real sizes for the optimizer.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources import files

# Scratch instances opened by the current job.
_OPEN_SCRATCHES: ContextVar[list["Scratch"]] = ContextVar("opened")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Manages the intermediate tables of one computation, which can be deleted once no longer needed.

    As a context manager, it deletes all of its tables on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._written: list[tuple[DataFrame | None, str]] = []
        _OPEN_SCRATCHES.get([]).append(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release_all()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        location = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(location)
        materialized_df = self._spark.read.schema(df.schema).parquet(location)
        self._written.append((materialized_df, location))
        return materialized_df

    def new_location(self) -> str:
        """Return a unique path for the caller to write to. It is deleted when all tables are released."""
        location = f"{self._folder}/{uuid.uuid4().hex}"
        self._written.append((None, location))
        return location

    def store_and_measure(
        self, df: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, Any]:
        """Like :meth:`store`, but also return the value of ``agg_expr`` over the materialized rows."""
        materialized_df = self.store(df)
        return materialized_df, materialized_df.agg(agg_expr).first()[0]

    def finish(self, result: DataFrame) -> DataFrame:
        """Materialize the final result and delete all other scratch tables of this instance."""
        materialized_df = self.store(result)
        self.release(*(df for df, _ in self._written if df is not materialized_df))
        return materialized_df

    def serves(self, df: DataFrame) -> bool:
        """Return whether ``df`` reads from any of this instance's tables."""
        dir_name = self._folder.rpartition("/")[2]
        return any(dir_name in file for file in df.inputFiles())

    def release_all(self) -> None:
        self.release(*(df for df, _ in self._written))

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing ``dfs``, ignoring any DataFrame that this instance did not materialize."""
        for materialized_df, location in self._written:
            if any(materialized_df is df for df in dfs):
                file_system, path = files.resolve_path(self._spark, location)
                file_system.delete(path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in scratch storage so that multiple queries can read it without recomputation."""
    return Scratch(df.sparkSession, prefix).store(df)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables on exit. A result that may depend on them is materialized first."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        scratches: list[Scratch] = []
        token = _OPEN_SCRATCHES.set(scratches)
        try:
            try:
                result = job(*args, **kwargs)
            finally:
                _OPEN_SCRATCHES.reset(token)
            is_independent = result.inputFiles() and not any(
                scratch.serves(result) for scratch in scratches
            )
            return result if is_independent else materialize(result, "result")
        finally:
            for scratch in scratches:
                scratch.release_all()

    return wrapper
