"""Spark sessions for the command line and for tests. The jobs themselves accept any session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Jobs share their cleaning stages, so a larger codegen cache avoids repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression takes longer than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Local mode handles small tables: use small partitions to spread them across cores, and small memory pages.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.buffer.pageSize": "2m",
}

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    local_conf = LOCAL_SETTINGS if _LOCAL_MASTER.fullmatch(master or "") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return _LOCAL_MASTER.fullmatch(spark.sparkContext.master) is not None


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
