"""Tests for data quality rules, result logging, the quality gate and quarantine."""

from datetime import UTC, datetime, timedelta

import pytest

from tallyhouse.catalog import (
    BRONZE_ACTIVITIES,
    BRONZE_ENTRIES,
    BRONZE_USERS,
    DQ_CHECKS,
    DQ_RESULTS,
    SILVER_ENTRIES,
    WIDE,
    Table,
)
from tallyhouse.plans.audit import dq_audit_layers
from tallyhouse.quality.quarantine import quarantine_entries
from tallyhouse.quality.rules import DEFAULT_RULES, Rule, to_dq_checks, get_table_rules
from tallyhouse.quality.suite import (
    QualityGateError,
    check_stored_tables,
    dq_run_suite,
    evaluate,
    load_active_rules,
)
from tallyhouse.silver.gate import gate_closed_flag
from tallyhouse.silver.tables import silver_entries, silver_users
from tallyhouse.sources.warehouse import Warehouse
from tests.support import make_entry, make_df, collect_rows, make_user

READINGS = Table("readings", dict(name="string", level="int"), audited=False)
USERNAME_CHECK = dict(id=1, type="NULL", active=True, range_check=False) | dict(
    target_schema="SILVER", target_table="SILVER_USERS", target_column="USERNAME"
)


def test_evaluates_each_rule_type_on_arbitrary_table(spark):
    df = make_df(
        spark,
        READINGS.ddl,
        [("a", -1), ("a", 0), ("a", 10), (None, 11), (None, None), ("", 0)],
    )
    expected = {
        ("NULL", "name"): "NULL_VIOLATION (2 records)",
        ("UNIQUE", " Name"): "UNIQUENESS_VIOLATION (4 duplicates)",
        ("DUPLICATE", "name"): "DUPLICATE_ROWS (2 groups)",
        ("DUPLICATE", "name, LEVEL"): "SUCCESS",
        ("RANGE", "level", True, 0, 10): "RANGE_VIOLATION (2 records)",
        ("ANYTHING", "level", True, None, 10): "RANGE_VIOLATION (1 records)",
        ("RANGE", "level", True): "SUCCESS",
        ("RANGE", "level", False, 0, 10): "UNSUPPORTED_CHECK_TYPE",
        ("null", "missing"): "UNSUPPORTED_CHECK_TYPE",
        ("RANGE", "name", True, 0, 10): "INVALID_RULE",
        ("NULL", "name, level"): "INVALID_RULE",
        ("UNIQUE", "name); --"): "INVALID_RULE",
    }
    rules = [
        Rule(rule_id, READINGS, *rule_args)
        for rule_id, rule_args in enumerate(expected)
    ]
    assert collect_rows(evaluate(df, rules), "id", "result") == list(
        enumerate(expected.values())
    )


def test_results_are_appended_to_log_before_gate_raises(spark, source, target):
    source.add(DQ_CHECKS, [USERNAME_CHECK])
    source.add(BRONZE_USERS, [make_user("ann")])
    dq_run_suite(spark, source, target, strict=True)
    source.add(BRONZE_USERS, [make_user(None)])
    with pytest.raises(QualityGateError, match="1 failed on silver_users"):
        dq_run_suite(spark, source, target, strict=True)
    log = collect_rows(
        Warehouse(spark, target).read(DQ_RESULTS), "execution_date", "result"
    )
    assert [result for _, result in log] == ["SUCCESS", "NULL_VIOLATION (1 records)"]
    assert abs(datetime.now(UTC) - log[-1][0].replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )


def test_rules_can_reference_audit_columns_with_or_without_stored_table(spark, source):
    expected = {
        ("NULL", "CREATED_BY"): "SUCCESS",
        ("UNIQUE", "CREATED_AT"): "UNIQUENESS_VIOLATION (1 duplicates)",
        ("DUPLICATE", "USERNAME, CREATED_AT"): "SUCCESS",
        ("DUPLICATE", "USERNAME, CREATED_BY"): "DUPLICATE_ROWS (1 groups)",
    }
    rules = (
        dict(id=rule_id, type=rule_type, target_column=columns)
        for rule_id, (rule_type, columns) in enumerate(expected)
    )
    source.add(DQ_CHECKS, [USERNAME_CHECK | rule for rule in rules])
    source.add(
        BRONZE_USERS,
        [
            make_user("ann"),
            make_user("bob"),
            make_user("ann", created_at=datetime(2025, 12, 2)),
        ],
    )
    expected_rows = list(enumerate(expected.values()))
    assert collect_rows(dq_run_suite(spark, source), "id", "result") == expected_rows
    assert (
        collect_rows(dq_audit_layers(spark, source, use_dq_checks=True), "id", "result")
        == expected_rows
    )
    silver_users(spark, source, source)
    assert collect_rows(dq_run_suite(spark, source), "id", "result") == expected_rows


def test_audit_runs_when_quality_gate_is_closed(spark, source):
    source.add(DQ_CHECKS, [USERNAME_CHECK | dict(target_table="DENORM_WIDE")])
    source.add(BRONZE_USERS, [make_user("ann")])
    source.add(BRONZE_ENTRIES, [make_entry("bob", date="1/7/24")])
    source.add(BRONZE_ACTIVITIES, [])
    gate_closed_flag(Warehouse(spark, source)).set()
    assert collect_rows(
        dq_audit_layers(spark, source, use_dq_checks=True), "result"
    ) == [("NULL_VIOLATION (1 records)",)]
    assert not Warehouse(spark, source).exists(WIDE)


def test_nothing_is_logged_without_an_active_rule(spark, source, target):
    source.add(DQ_CHECKS, [USERNAME_CHECK | dict(active=False)])
    assert dq_run_suite(spark, source, target, strict=True).isEmpty()
    assert not Warehouse(spark, target).exists(DQ_RESULTS)


def test_quarantine_preserves_row_count_and_accepts_only_valid_rows(
    spark, dirty, target
):
    quarantined_df = quarantine_entries(spark, dirty, target)
    valid_df = Warehouse(spark, target).read(SILVER_ENTRIES)
    assert (
        quarantined_df.count() + valid_df.count()
        == Warehouse(spark, dirty).read(BRONZE_ENTRIES).count()
    )
    assert set(
        collect_rows(evaluate(valid_df, get_table_rules(SILVER_ENTRIES)), "result")
    ) == {("SUCCESS",)}


def test_default_rules_round_trip_through_dq_checks_table(spark, target):
    Warehouse(spark, target).replace(DQ_CHECKS, to_dq_checks(spark))
    assert set(load_active_rules(spark, target)) == set(DEFAULT_RULES)


def test_gate_distinguishes_duplicates_within_and_across_loads(spark, source, target):
    source.add(
        BRONZE_ENTRIES, [make_entry(), make_entry(created_at=datetime(2025, 12, 2))]
    )
    silver_entries(spark, source, target)
    per_load_rule, global_rule = (
        Rule(1, SILVER_ENTRIES, "DUPLICATE", columns)
        for columns in ("ITEMS, CREATED_AT", "ITEMS")
    )
    assert check_stored_tables([per_load_rule], Warehouse(spark, target)) == {}
    assert check_stored_tables([global_rule], Warehouse(spark, target)) == {
        "silver_entries": 1
    }
