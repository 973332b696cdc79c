"""Start a streaming query, checkpointed alongside its output, and await termination."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.catalog import Table
from tallyhouse.session import is_local, session_settings
from tallyhouse.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# A query copies the session config at startup. This lock guards the temporary overrides applied for that step.
_START_LOCK = Lock()


class ReplacedSourceError(RuntimeError):
    """The source table was fully refreshed during a streaming aggregation, which would double-count its rows."""


@dataclass(frozen=True)
class Schedule:
    """Micro-batch size limit and optional trigger interval (``every``, e.g. ``"5 minutes"``)."""

    every: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = Schedule()


class StreamJob:
    """A streaming job from a source directory to a target directory. ``name`` determines its checkpoint path."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        target: str | None,
        schedule: Schedule,
    ):
        self.target = Warehouse.for_output(spark, target)
        self._spark = spark
        self._source = Warehouse(spark, source)
        self._checkpoint = f"{self.target.root}/_checkpoints/{name}"
        self._schedule = schedule

    def read(self, table: Table) -> DataFrame:
        # By default, Spark skips files that arrive with a modification time more than a week old.
        options = {
            "maxFilesPerTrigger": str(self._schedule.files_per_batch),
            "maxFileAge": "36500d",
        }
        return self._source.read_stream(table, options)

    def keep_up_to_date(
        self, table: Table, source: Table, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite ``table`` with a small ``aggregate`` of ``source`` after each micro-batch, and return it.

        A full refresh of the source redelivers every row. A running query fails before writing incorrect
        results, and the next run recomputes the aggregate from a new checkpoint.
        """
        refresh_id = self._source.refresh_id(source)

        def overwrite_target(batch_df: DataFrame, _batch_id: int) -> None:
            if self._source.refresh_id(source) != refresh_id:
                raise ReplacedSourceError(
                    f"{source.name} was replaced; start the stream again to count afresh."
                )
            self.target.replace(table, batch_df)

        writer = (
            aggregate(self.read(source))
            .writeStream.outputMode("complete")
            .foreachBatch(overwrite_target)
        )
        self._run(
            writer,
            f"{self._checkpoint}-{refresh_id}" if refresh_id else self._checkpoint,
        )
        return self.target.read_or_empty(table)

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Pass each micro-batch and its ID to a callback. It must be idempotent: a restart can replay the last batch."""
        self._run(stream_df.writeStream.foreachBatch(process_batch), self._checkpoint)

    def _run(self, writer: DataStreamWriter, checkpoint: str) -> None:
        interval = self._schedule.every
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _START_LOCK, session_settings(self._spark, self._local_settings()):
            query = writer.option("checkpointLocation", checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _local_settings(self) -> dict[str, str]:
        """Cap shuffle partitions at the core count in local mode, where extra ones only add state store overhead."""
        if not is_local(self._spark):
            return {}
        cores = self._spark.sparkContext.defaultParallelism
        return {
            _SHUFFLE_PARTITIONS_KEY: str(
                min(cores, int(self._spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
            )
        }
