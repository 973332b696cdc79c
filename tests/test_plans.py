"""Tests for pipeline entry points: quality gates, failure handling and reruns."""

from pathlib import Path

import pytest

from tallyhouse import catalog
from tallyhouse.bronze.loading import EmptyCollectionError
from tallyhouse.jobs import JOBS
from tallyhouse.plans.end_to_end import run_end_to_end
from tallyhouse.plans.silver import run_silver
from tallyhouse.quality.suite import QualityGateError
from tallyhouse.silver.tables import denorm_wide
from tallyhouse.sources.scratch import get_scratch_root
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    InputFolder,
    assert_matches_reference_sql,
    creation_of,
    documents,
    make_entry,
    list_data_files,
    collect_rows,
    make_user,
)

RAW_TIMESTAMP = "3:05 PM - 4/10/24"


def write_export(
    folder: InputFolder, price: int = 90, collections=("users", "entries", "activities")
) -> InputFolder:
    expense = dict(
        paid_by="ann",
        items="milk",
        price=price,
        date="4/10/24",
        created_at=RAW_TIMESTAMP,
        owed_by=["ann", "bob"],
    )
    activity = dict(
        username="ann",
        activity="created entry for milk",
        date="4/10/24",
        created_at=RAW_TIMESTAMP,
    )
    bodies = dict(users=dict(username="ann"), entries=expense, activities=activity)
    for doc_id, (name, body) in enumerate(bodies.items()):
        if name in collections:
            folder.add(catalog.SOURCE_DOCS, documents(name, body, first_id=doc_id))
    folder.add(
        catalog.CATEGORY_RULES, [dict(rule_id=1, keyword="milk", category="groceries")]
    )
    return folder


def test_failed_quality_gate_preserves_existing_wide_table(spark, source, target):
    source.add(catalog.BRONZE_USERS, [make_user("ann")])
    source.add(catalog.BRONZE_ENTRIES, [make_entry()])
    source.add(catalog.BRONZE_ACTIVITIES, [creation_of(make_entry())])
    assert_matches_reference_sql(
        run_silver(spark, source, target), "run_silver", source
    )
    wide_files = list_data_files(target, catalog.WIDE)

    source.add(catalog.BRONZE_ENTRIES, [make_entry(price="-1")])
    assert collect_rows(run_silver(spark, source, target)) == [
        ("calendar_dim", "ok", 5844, 0, 0),
        ("denorm_wide", "blocked", None, 0, 0),
        ("silver_activities", "ok", 1, 4, 0),
        ("silver_entries", "failed", 2, 9, 1),
        ("silver_users", "ok", 1, 6, 0),
    ]
    assert wide_files and list_data_files(target, catalog.WIDE) == wide_files
    assert Warehouse(spark, target).read(catalog.DQ_RESULTS).count() == 2 * 19


def test_rerun_after_success_starts_over_and_can_fail_quality_gate(
    spark, source, target, tmp_path
):
    assert run_end_to_end(spark, write_export(source), target).count() == 20
    rerun_df = run_end_to_end(
        spark, write_export(InputFolder(tmp_path / "next"), price=-5), target
    )
    assert collect_rows(rerun_df.groupBy("layer").count()) == [
        ("bronze", 3),
        ("silver", 4),
    ]
    warehouse = Warehouse(spark, target)
    assert collect_rows(warehouse.read(catalog.SILVER_ENTRIES), "price") == [("-5.00",)]
    assert collect_rows(warehouse.read(catalog.DEBT_LEDGER)) == [
        ("bob", "ann", "2024-10", "45.00")
    ]
    assert collect_rows(warehouse.read(catalog.TOP_ITEMS)) == [
        ("groceries", 1, ["milk"])
    ]


def test_run_resumes_after_missing_collection_is_exported(spark, source, target):
    with pytest.raises(EmptyCollectionError):
        run_end_to_end(
            spark,
            write_export(source, price=-5, collections=("users", "entries")),
            target,
        )
    assert (
        run_end_to_end(
            spark, write_export(source, collections=("activities",)), target
        ).count()
        == 7
    )


def test_strict_gate_raises_after_logging_configured_rule_results(
    spark, source, target
):
    signup_time_check = dict(
        id=77,
        type="NULL",
        active=True,
        range_check=False,
        target_column="USER_CREATED_AT",
    )
    checks = [
        signup_time_check | dict(target_schema="SILVER", target_table="SILVER_USERS")
    ]
    write_export(source).add(catalog.DQ_CHECKS, checks)
    InputFolder(target).add(catalog.DQ_CHECKS, checks)
    for job, folder in ((run_end_to_end, source), (run_silver, target)):
        with pytest.raises(QualityGateError, match="1 failed on silver_users"):
            job(spark, folder, target, use_dq_checks=True, strict=True)
    warehouse = Warehouse(spark, target)
    assert collect_rows(warehouse.read(catalog.DQ_RESULTS), "id") == [(77,), (77,)]
    assert not warehouse.exists(catalog.WIDE)


@pytest.mark.parametrize("name", ["entry_history", "merge_entry_changes"])
def test_table_writing_job_cleans_up_scratch_files(spark, dirty, target, name):
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    files_before = set(scratch_root.rglob("part-*"))
    JOBS[name](spark, dirty, target)
    assert set(scratch_root.rglob("part-*")) == files_before


@pytest.mark.parametrize(
    "name", ["price_outliers", "items_bought_together", "spending_restatements"]
)
def test_report_leaves_only_its_result_in_scratch(spark, dirty, name):
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    files_before = set(scratch_root.rglob("part-*"))
    result_df = JOBS[name](spark, dirty)
    (folder,) = {
        file.parent for file in set(scratch_root.rglob("part-*")) - files_before
    }
    assert collect_rows(spark.read.parquet(str(folder))) == collect_rows(result_df)
