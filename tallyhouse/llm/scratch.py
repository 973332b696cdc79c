"""Scratch tables for computations whose shuffles are about as large as the corpus."""

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_settings
from tallyhouse.sources.scratch import Scratch

_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_restore_stacks: dict[SparkSession, ExitStack] = {}


class CorpusScratch(Scratch):
    """Scratch storage that makes Spark delete a step's shuffle files once its table is written.

    Otherwise the files remain until the next garbage collection, and the disks must hold the shuffle
    data of all steps at once. Deleting them is safe because later steps read from the table.
    """

    def store(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().store(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Threads may share a session, so the last to exit restores its settings."""
    with _lock:
        _active_writers[spark] += 1
        if spark not in _restore_stacks:
            _restore_stacks[spark] = ExitStack()
            _restore_stacks[spark].enter_context(session_settings(spark, _SETTINGS))
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _restore_stacks.pop(spark).close()
