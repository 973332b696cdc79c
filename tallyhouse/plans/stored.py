"""Load tables from any layer for warehouse-wide jobs."""

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import LAYER_BY_TABLE, SILVER_ACTIVITIES, WIDE, Table
from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans.gold import GOLD_JOBS, USER_BEHAVIOR
from tallyhouse.session import session_settings
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

# Only this job reads its temporary tables, so they can use stronger compression than published tables.
_ZSTD_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_or_build_tables(
    spark: SparkSession,
    source: str,
    tables: Collection[Table],
    scratch: Scratch,
    audit: bool = False,
) -> dict[Table, DataFrame]:
    """Read each table as stored, including its audit columns if ``audit`` is set.

    Silver and gold tables missing from ``source`` are first built in ``scratch``. They are never published,
    so the quality gate is bypassed.
    """
    table_source = open_table_source(spark, source)
    temp_warehouse = Warehouse(spark, scratch.new_location())
    missing = {
        table
        for table in tables
        if LAYER_BY_TABLE[table] != "bronze" and not table_source.exists(table)
    }
    silver = Silver(spark, source, past_gate=True)

    def build_silver_table(table: Table) -> None:
        silver.hold(
            table, temp_warehouse.replace(table.unpartitioned, silver.as_written(table))
        )

    gold_jobs = [job for job in GOLD_JOBS if missing.intersection(job.control_columns)]
    with session_settings(spark, _ZSTD_SETTINGS), ExitStack() as stack:
        run_concurrently(
            spark,
            build_silver_table,
            [table for table in missing - {WIDE} if LAYER_BY_TABLE[table] == "silver"],
        )
        if USER_BEHAVIOR in gold_jobs:
            # That job materializes the cleaned activities anyway. Doing it first lets the wide table reuse them.
            stack.enter_context(silver.holding(SILVER_ACTIVITIES))
        if WIDE in missing:
            build_silver_table(WIDE)
        run_concurrently(
            spark, lambda job: job.refresh(silver, temp_warehouse), gold_jobs
        )
    return {
        table: (temp_warehouse if table in missing else table_source).read(
            table, audit=audit
        )
        for table in tables
    }
