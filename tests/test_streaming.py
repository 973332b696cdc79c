"""Tests that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import catalog
from tallyhouse.jobs import JOBS
from tallyhouse.silver.cleaning import parse_activities
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.monitor import stream_dq_monitor
from tallyhouse.streaming.runner import Schedule
from tallyhouse.streaming.seen import DeduplicationStore
from tests.support import (
    make_activity,
    assert_matches_reference_sql,
    make_entry,
    failing_write,
    collect_rows,
)

STREAM_INPUT_TABLES = dict(
    stream_bronze_ingest=[catalog.SOURCE_DOCS],
    stream_silver_activities=[catalog.BRONZE_ACTIVITIES],
    stream_hourly_activity=[catalog.BRONZE_ACTIVITIES],
    stream_entry_activity_match=[catalog.BRONZE_ENTRIES, catalog.BRONZE_ACTIVITIES],
    stream_user_balances=[catalog.ENTRY_CHANGES],
    stream_dq_monitor=[catalog.BRONZE_ENTRIES],
)
NUM_BATCHES = 3


@pytest.fixture
def deliver(dirty, source):
    """Return a function that writes a random third of a stream's input to the source, ignoring event-time order."""

    def write_input_batch(name: str, batch_index: int) -> None:
        for table in STREAM_INPUT_TABLES[name]:
            rows = pq.read_table(f"{dirty}/{table.name}.parquet").to_pylist()
            random.Random(table.name).shuffle(rows)
            source.add(table, rows[batch_index::NUM_BATCHES])

    return write_input_batch


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_out_of_order_batches_with_restart_match_reference_sql(
    spark, dirty, source, target, deliver, name
):
    for batch_indices in ([0], [1, 2]):
        for batch_index in batch_indices:
            deliver(name, batch_index)
        result_df = JOBS[name](spark, source, target, Schedule(files_per_batch=1))
    assert_matches_reference_sql(result_df, name, dirty)


@pytest.mark.parametrize(
    ("name", "table", "write"),
    [
        ("stream_bronze_ingest", catalog.BRONZE_ENTRIES, "append_batch"),
        ("stream_user_balances", catalog.USER_BALANCES, "append"),
        ("stream_dq_monitor", catalog.DAILY_VIOLATIONS, "replace"),
        ("stream_hourly_activity", catalog.HOURLY_ACTIVITY, "replace"),
        ("stream_entry_activity_match", catalog.ENTRY_MATCHES, "append_batch"),
    ],
    ids=["ingest", "balances", "monitor", "hourly", "match"],
)
def test_partially_failed_batch_is_applied_exactly_once(
    spark, source, target, deliver, name, table, write
):
    deliver(name, 0)
    JOBS[name](spark, source, target)
    deliver(name, 1)
    with failing_write(table, write), pytest.raises(StreamingQueryException):
        JOBS[name](spark, source, target)
    assert_matches_reference_sql(JOBS[name](spark, source, target), name, source)


def test_file_with_old_modification_time_is_not_skipped(spark, source, target):
    source.add(catalog.BRONZE_ENTRIES, [make_entry()])
    stream_dq_monitor(spark, source, target)
    os.utime(source.add(catalog.BRONZE_ENTRIES, [make_entry(price="-1")]), (0, 0))
    assert collect_rows(
        stream_dq_monitor(spark, source, target), "violations", "rows_checked"
    ) == [(1, 2)]


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, source, target):
    source.add(catalog.BRONZE_ENTRIES, [make_entry(price="-1")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_dq_monitor, spark, source, target, Schedule(every="1 second")
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            source.add(catalog.BRONZE_ENTRIES, [make_entry(price="-2"), make_entry()])
            query.processAllAvailable()
            query.stop()
    assert collect_rows(future.result(), "rule_id", "violations", "rows_checked") == [
        (14, 2, 3)
    ]


def test_stream_leaves_session_config_unchanged(spark, dirty):
    original_conf = spark.conf.getAll
    stream_dq_monitor(spark, dirty)
    assert spark.conf.getAll == original_conf


def test_reloaded_bronze_table_is_not_counted_twice(spark, source, target):
    source.add(catalog.BRONZE_ENTRIES, [make_entry(price="-1")])
    for _ in range(2):
        Warehouse(spark, target).replace(
            catalog.BRONZE_ENTRIES,
            Warehouse(spark, source).read(catalog.BRONZE_ENTRIES),
        )
        assert collect_rows(
            stream_dq_monitor(spark, target, target), "violations", "rows_checked"
        ) == [(1, 1)]


def test_deduplication_store_prunes_day_partitions_and_is_idempotent_on_replay(
    spark, source, target
):
    def add_batch(batch_id: int, *rows: dict):
        return dedup_store.add(
            parse_activities(
                spark.read.parquet(str(source.add(catalog.BRONZE_ACTIVITIES, rows)))
            ),
            batch_id,
        )

    warehouse = Warehouse(spark, target)
    dedup_store = DeduplicationStore(
        warehouse, catalog.SILVER_ACTIVITIES, "activity_created_at"
    )
    null_timestamp_rows = [
        make_activity(f"user{i}", activity_created_at=None) for i in range(50)
    ]
    add_batch(
        0,
        make_activity(date="1/9/24"),
        make_activity(date="2/9/24"),
        *null_timestamp_rows,
    )
    assert (
        len(list(Path(warehouse.path(catalog.SILVER_ACTIVITIES)).glob("day=none-*")))
        > 8
    )
    for _ in range(2):
        result_df = add_batch(
            1, make_activity(date="2/9/24"), *[make_activity("bob", date="2/9/24")] * 3
        )
        assert collect_rows(result_df, "username", "is_new") == [
            ("ann", False),
            ("bob", True),
        ]
        assert all("/day=2024-09-02/" in file for file in result_df.inputFiles())
    assert add_batch(2, *null_timestamp_rows).filter("is_new").isEmpty()
    assert warehouse.read(catalog.SILVER_ACTIVITIES).count() == 53
