"""Tests for cross-layer and cross-source jobs: audit, data dictionary, database-backed warehouse and export diff."""

from decimal import Decimal

import pytest

from tallyhouse import catalog
from tallyhouse.changes.exports import diff_entry_exports
from tallyhouse.cli import main
from tallyhouse.plans.audit import dq_audit_layers
from tallyhouse.plans.dictionary import (
    PROFILED_TABLES,
    data_dictionary,
    build_data_dictionary,
)
from tallyhouse.quality.suite import dq_run_suite
from tallyhouse.sources.warehouse import Warehouse
from tests.support import InputFolder, collect_rows, run_reference_sql


def test_data_dictionary_matches_python_profile(spark, dirty):
    profiles = {
        (row.table_name, row.column_name): row
        for row in data_dictionary(spark, dirty).collect()
    }
    assert len(profiles) == sum(len(table.columns) for table in PROFILED_TABLES)
    for table in PROFILED_TABLES:
        for column_name, values in (
            run_reference_sql(table.name, dirty).to_pydict().items()
        ):
            data_type = table.columns[column_name]
            non_null_values = [value for value in values if value is not None]
            range_values = (
                non_null_values
                if data_type.startswith(("int", "bigint", "decimal", "date"))
                else []
            )
            row = profiles[table.name, column_name]
            assert row.description.strip() and row.data_type == data_type
            assert (row.row_count, row.null_count) == (
                len(values),
                len(values) - len(non_null_values),
            )
            assert row.distinct_count == (
                None
                if data_type.startswith(("double", "array"))
                else len(set(non_null_values))
            )
            assert row.max_length == (
                max(map(len, non_null_values), default=None)
                if data_type == "string"
                else None
            )
            assert (row.min_value, row.max_value) == (
                (str(min(range_values)), str(max(range_values)))
                if range_values
                else (None, None)
            )


def test_data_dictionary_computes_null_distinct_and_min_max_stats_per_column(
    spark, source
):
    min_balance = "-999999999999999999.99"
    duplicate_row = dict(debtor="", creditor="ann", net_balance=Decimal(min_balance))
    source.add(
        catalog.DEBT_LEDGER,
        [
            duplicate_row,
            duplicate_row,
            dict(creditor="Ann😀", net_balance=Decimal(0)),
            {},
        ],
    )
    source.add(
        catalog.BUSIEST_DAYS,
        [dict(day_of_month=9, activity_count=2**63 - 1), dict(day_of_month=10)],
    )
    source.add(catalog.SILVER_USERS, [])
    tables = (catalog.DEBT_LEDGER, catalog.BUSIEST_DAYS, catalog.SILVER_USERS)
    dictionary_df = build_data_dictionary(
        {table: Warehouse(spark, source).read(table) for table in tables}
    )
    assert collect_rows(
        dictionary_df.drop("table_name", "data_type", "description")
    ) == [
        ("activity_count", 2, 1, 1, None, str(2**63 - 1), str(2**63 - 1)),
        ("admin", 0, 0, 0, None, None, None),
        ("creditor", 4, 1, 2, 4, None, None),
        ("day_of_month", 2, 0, 2, None, "9", "10"),
        ("debtor", 4, 2, 1, 0, None, None),
        ("net_balance", 4, 1, 2, None, min_balance, "0.00"),
        ("user_created_at", 0, 0, 0, None, None, None),
        ("username", 0, 0, 0, None, None, None),
        ("year_month", 4, 4, 0, None, None, None),
    ]


@pytest.fixture
def exports(tmp_path) -> tuple[InputFolder, InputFolder]:
    base_entry = dict(items="tea", price=Decimal(5), owed_by=["ann", None])
    edits = [
        {},
        dict(items="Tea", owed_by=[None, "ann"]),
        dict(paid_by="", price=None),
        dict(owed_by=[]),
    ]
    older = InputFolder(tmp_path / "older")
    newer = InputFolder(tmp_path / "newer")
    older.add(
        catalog.ENTRY_EXPORT,
        [dict(base_entry, entry_id=entry_id) for entry_id in range(5)],
    )
    newer.add(
        catalog.ENTRY_EXPORT,
        [
            dict(base_entry | edit, entry_id=entry_id)
            for entry_id, edit in enumerate(edits)
        ],
    )
    newer.add(catalog.ENTRY_EXPORT, [dict(entry_id=5)])
    return older, newer


def test_export_diff_detects_inserts_updates_and_deletes(spark, exports):
    older, newer = exports
    assert collect_rows(
        diff_entry_exports(spark, newer, older),
        "entry_id",
        "op",
        "changed_fields",
        "items",
    ) == [
        (1, "update", ["items", "owed_by"], "Tea"),
        (2, "update", ["paid_by", "price"], "tea"),
        (3, "update", ["owed_by"], "tea"),
        (4, "delete", [], None),
        (5, "insert", [], None),
    ]
    assert diff_entry_exports(spark, newer, newer).isEmpty()


def test_cli_writes_export_diff(spark, exports, target):
    older, newer = exports
    assert (
        main(
            [
                "diff_entry_exports",
                "--source",
                newer,
                "--older",
                older,
                "--target",
                target,
            ],
            spark,
        )
        == 0
    )
    assert Warehouse(spark, target).read(catalog.EXPORT_CHANGES).count() == 5
