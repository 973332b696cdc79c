"""Incremental table tests: results are independent of batching, and failures cause no data loss or duplicates."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import (
    BRONZE_ACTIVITIES,
    BRONZE_ENTRIES,
    BRONZE_USERS,
    ENTRY_CHANGES,
    MONTHLY_TOTALS,
    WIDE,
)
from tallyhouse.changes.batches import (
    MONTHLY_SPENDING,
    incremental_monthly_spending,
    merge_entry_changes,
)
from tallyhouse.changes.merge import IDS_PER_RANGE, EntryStore
from tallyhouse.changes.wide_months import refresh_wide_months
from tallyhouse.silver.tables import denorm_wide
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    InputFolder,
    make_activity,
    assert_matches_reference_sql,
    make_change,
    creation_of,
    make_entry,
    failing_write,
    list_data_files,
    collect_rows,
    make_user,
)


@pytest.mark.parametrize("batches", [1, 4])
def test_result_is_independent_of_batch_count(spark, dirty, batches):
    totals_df = incremental_monthly_spending(spark, dirty, batches=batches)
    assert_matches_reference_sql(totals_df, "incremental_monthly_spending", dirty)


def test_late_stale_changes_do_not_overwrite_or_restore_entries(spark, source, target):
    source.add(
        ENTRY_CHANGES,
        [
            make_change(3, entry_id=1, price="30"),
            make_change(4, entry_id=2, op="delete"),
        ],
    )
    merge_entry_changes(spark, source, target)
    late_arrival = dict(received_at=datetime(2025, 6, 1))
    source.add(
        ENTRY_CHANGES,
        [
            make_change(1, entry_id=1, price="10") | late_arrival,
            make_change(2, entry_id=2) | late_arrival,
        ],
    )
    assert collect_rows(
        merge_entry_changes(spark, source, target), "entry_id", "price"
    ) == [(1, "30.00")]


def test_group_key_change_updates_both_groups_without_rewriting_other_partitions(
    spark, source, target
):
    source.add(
        ENTRY_CHANGES,
        [
            make_change(1, entry_id=1),
            make_change(2, entry_id=IDS_PER_RANGE, date="1/5/25", price="x"),
        ],
    )
    incremental_monthly_spending(spark, source, target, batches=1)
    store = EntryStore(Warehouse(spark, target), MONTHLY_SPENDING)

    def list_unaffected_files() -> tuple[set, set]:
        return list_data_files(target, store.table, "id_range=1"), list_data_files(
            target, MONTHLY_TOTALS, "year_month=2025-05"
        )

    files_before = list_unaffected_files()
    source.add(
        ENTRY_CHANGES, [make_change(3, entry_id=1, paid_by="bob", date="1/2/25")]
    )
    update_df = Warehouse(spark, source).read(ENTRY_CHANGES).filter("change_id = 3")
    store.apply(update_df)
    store.apply(update_df)
    assert all(files_before) and list_unaffected_files() == files_before
    assert collect_rows(store.totals()) == [
        ("ann", "2025-05", 1, 0, "0.00"),
        ("bob", "2025-02", 1, 1, "90.00"),
    ]


def test_new_file_is_processed_even_if_its_changes_predate_last_run(
    spark, source, target
):
    jobs = (merge_entry_changes, incremental_monthly_spending)
    source.add(ENTRY_CHANGES, [make_change(1, entry_id=1), make_change(5, entry_id=2)])
    for job in jobs:
        job(spark, source, target, batches=1)
    source.add(
        ENTRY_CHANGES,
        [
            make_change(3, entry_id=3),
            make_change(4, entry_id=1, op="delete"),
            make_change(6, entry_id=4),
        ],
    )
    entries_df, totals_df = (job(spark, source, target) for job in jobs)
    assert collect_rows(entries_df, "entry_id") == [(2,), (3,), (4,)]
    assert collect_rows(totals_df) == [("ann", "2025-01", 3, "270.00")]
    with patch.object(EntryStore, "apply") as mock_apply:
        merge_entry_changes(spark, source, target)
    mock_apply.assert_not_called()


def test_single_change_to_large_store_writes_three_rows(spark, source, target):
    source.add(
        ENTRY_CHANGES,
        [make_change(1, entry_id=i, paid_by=f"user{i % 500}") for i in range(5000)],
    )
    source.add(ENTRY_CHANGES, [make_change(2, entry_id=7, paid_by="bob")])
    changes_df = Warehouse(spark, source).read(ENTRY_CHANGES)
    store = EntryStore(Warehouse(spark, target), MONTHLY_SPENDING)
    store.apply(changes_df.filter("change_id = 1"))
    files_before = set(Path(target).rglob("part-*"))
    store.apply(changes_df.filter("change_id = 2"))
    store.apply(changes_df)
    files_after = set(Path(target).rglob("part-*"))
    assert files_after > files_before
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before) == 3
    )


def test_compaction_keeps_one_row_per_key_after_write_failure(spark, dirty, target):
    changes_df = Warehouse(spark, dirty).read(ENTRY_CHANGES)
    warehouse = Warehouse(spark, target)
    store = EntryStore(warehouse, MONTHLY_SPENDING, compact_after=2)
    store.apply(changes_df.filter("change_id % 4 = 0"))
    with failing_write(MONTHLY_TOTALS), pytest.raises(OSError):
        store.apply(changes_df.filter("change_id % 4 = 1"))
    store.apply(changes_df.filter("change_id % 4 = 2"))
    assert warehouse.read(MONTHLY_TOTALS).count() == store.totals().count()
    assert (
        warehouse.read(store.table)
        .groupBy("entry_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert_matches_reference_sql(
        incremental_monthly_spending(spark, dirty, target),
        "incremental_monthly_spending",
        dirty,
    )
    assert_matches_reference_sql(store.entries(), "merge_entry_changes", dirty)


@pytest.mark.parametrize(
    "name", ["monthly_totals", "monthly_totals_entries", "monthly_totals_entries_files"]
)
def test_rerun_recovers_from_failure_between_table_writes(spark, source, target, name):
    source.add(ENTRY_CHANGES, [make_change(1, entry_id=1), make_change(2, entry_id=2)])
    incremental_monthly_spending(spark, source, target, batches=1)
    source.add(
        ENTRY_CHANGES,
        [
            make_change(3, entry_id=1, price="5"),
            make_change(4, entry_id=2, op="delete"),
        ],
    )
    with failing_write(MONTHLY_TOTALS.named(name), "append"), pytest.raises(OSError):
        incremental_monthly_spending(spark, source, target)
    assert collect_rows(incremental_monthly_spending(spark, source, target)) == [
        ("ann", "2025-01", 1, "5.00")
    ]


def test_refresh_is_idempotent_and_only_rewrites_partitions_with_new_rows(
    spark, source, target
):
    def add_expenses(*expenses: dict) -> None:
        source.add(BRONZE_ENTRIES, expenses)
        source.add(BRONZE_ACTIVITIES, map(creation_of, expenses))

    source.add(BRONZE_USERS, [make_user("ann")])
    add_expenses(
        make_entry(date="4/9/25"),
        make_entry(date="4/10/25"),
        make_entry(date="", entry_created_at="3:05 PM - 4/10/25"),
    )
    denorm_wide(spark, source, target)
    september_files = list_data_files(target, WIDE, "year_month=2025-09")
    add_expenses(
        *(
            make_entry(date=day, entry_created_at="12:00 AM - 1/11/25")
            for day in ("30/10/25", "1/11/25", "")
        )
    )

    with failing_write(WIDE, "replace_partitions"), pytest.raises(OSError):
        refresh_wide_months(spark, source, target)
    for _ in range(2):
        assert collect_rows(
            refresh_wide_months(spark, source, target),
            "year_month",
            "row_count",
            "rewritten",
        ) == [
            (None, 2, True),
            ("2025-09", 1, False),
            ("2025-10", 2, True),
            ("2025-11", 1, True),
        ]
    assert (
        september_files
        and list_data_files(target, WIDE, "year_month=2025-09") == september_files
    )
    assert_matches_reference_sql(
        Warehouse(spark, target).read(WIDE), "denorm_wide", source
    )


def test_refresh_removes_moved_or_deleted_recent_expense_from_old_partition(
    spark, tmp_path, target
):
    def refresh_and_verify(name: str, *recent_dates: str) -> list[tuple]:
        expenses = [make_entry(date="4/8/25"), make_entry(date="4/9/25")]
        expenses += [
            make_entry(date=day, entry_created_at="9:00 AM - 2/11/25")
            for day in recent_dates
        ]
        source = InputFolder(tmp_path / name)
        source.add(BRONZE_USERS, [make_user("ann")])
        source.add(BRONZE_ENTRIES, expenses)
        source.add(BRONZE_ACTIVITIES, map(creation_of, expenses))
        partition_stats = collect_rows(
            refresh_wide_months(spark, source, target),
            "year_month",
            "added_rows",
            "rewritten",
        )
        assert_matches_reference_sql(
            Warehouse(spark, target).read(WIDE), "denorm_wide", source
        )
        return partition_stats

    unchanged_stats = [("2025-08", 0, False), ("2025-09", 0, False)]
    assert refresh_and_verify("first", "5/9/25", "") == [
        (None, 1, True),
        unchanged_stats[0],
        ("2025-09", 1, True),
    ]
    august_files = list_data_files(target, WIDE, "year_month=2025-08")
    assert refresh_and_verify("moved", "5/10/25") == [
        *unchanged_stats,
        ("2025-10", 1, True),
    ]
    assert refresh_and_verify("deleted") == unchanged_stats
    assert (
        august_files
        and list_data_files(target, WIDE, "year_month=2025-08") == august_files
    )


def test_refresh_matches_recent_expenses_against_full_activity_log(
    spark, source, target
):
    recent_creation = dict(entry_created_at="9:00 AM - 2/11/25")
    unlogged_entry = make_entry(items="tea", date="1/10/25", **recent_creation)
    clock_skewed_entry = make_entry(
        date="2/11/25", updated_at="3:05 PM - 4/10/24", **recent_creation
    )
    source.add(BRONZE_USERS, [make_user("ann")])
    source.add(
        BRONZE_ENTRIES,
        [
            unlogged_entry,
            make_entry(items="jam", date="2/9/24", **recent_creation),
            clock_skewed_entry,
        ],
    )
    source.add(
        BRONZE_ACTIVITIES,
        [make_activity(date="1/9/24"), make_activity(text="updated entry for rice")],
    )
    refresh_wide_months(spark, source, target)
    assert collect_rows(Warehouse(spark, target).read(WIDE), "items", "activity") == [
        ("rice", "updated entry for rice")
    ]
