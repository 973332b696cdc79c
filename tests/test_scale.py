"""Tests that physical plans scale to very large and heavily skewed tables."""

import re
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import (
    EXPENSE_CATEGORIES,
    SILVER_ENTRIES,
    TOP_ITEMS,
    USER_ACTIVITIES,
    WIDE,
)
from tallyhouse.jobs import JOBS
from tallyhouse.operators.joins import lookup_join, lookup_join_with_counts
from tallyhouse.plans.dictionary import build_data_dictionary
from tallyhouse.quality.rules import get_table_rules
from tallyhouse.quality.suite import evaluate
from tallyhouse.session import session_settings
from tallyhouse.silver.tables import Silver, denorm_wide
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse, create_empty_df
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

# Maximum number of shuffles allowed per report, starting from the bronze tables.
EXPECTED_SHUFFLE_COUNTS = dict(
    explode_members=0,
    entry_version_history=0,
    user_debt_positions=1,
    extract_items=1,
    categorize_by_rules=1,
    forecast_user_spend=1,
    approx_price_quantiles=1,
    approx_active_users=2,
    monthly_active_users=2,
    category_spend=2,
    top_items_per_user=2,
    rolling_user_spend=2,
    spending_spikes=2,
    double_submitted_entries=2,
    recurring_expenses=2,
    reimbursement_cycles=2,
    debt_aging=2,
    activity_sessions=3,
    admin_vs_regular=3,
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_reports_run_in_jvm_within_shuffle_limit(spark, dirty, name):
    plan = get_physical_plan(JOBS[name](spark, dirty))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)
    assert count_shuffles(plan) <= EXPECTED_SHUFFLE_COUNTS[name]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, dirty):
    plan = get_physical_plan(JOBS["rolling_user_spend"](spark, dirty))
    assert "ReadSchema: struct<paid_by:string,date:string,price:string>" in plan
    assert "PushedFilters: [IsNotNull(paid_by)" in plan


def test_top_items_applies_window_group_limit_before_shuffle(spark, dirty):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        get_physical_plan(JOBS["top_items_per_user"](spark, dirty)),
    )


def test_wide_table_broadcasts_only_calendar(spark, dirty):
    plan = get_physical_plan(Silver(spark, dirty).wide)
    assert set(re.findall(r"(\w+Join) \[(?:\w+\()*([a-z_]+)", plan)) == {
        ("BroadcastHashJoin", "date"),
        ("SortMergeJoin", "paid_by"),
        ("SortMergeJoin", "matched_at"),
        ("SortMergeJoin", "activity"),
    }
    assert not re.search("Cartesian|NestedLoop", plan)


def test_wide_table_summarizes_activity_log_in_one_pruned_scan(spark, dirty):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(Silver(spark, dirty).wide)
    )
    assert {columns for columns in read_schemas if columns.count(",") < 2} == {
        "activity:string,date:string",
        "items:string",
    }


def test_wide_table_reuses_join_shuffle_for_deduplication(spark, dirty):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", get_physical_plan(Silver(spark, dirty).wide)
    )
    assert shuffle_keys and not any("notes" in keys for keys in shuffle_keys)


def test_data_dictionary_reads_each_column_once_and_counts_every_row(spark, source):
    days = [dict(day_name="Monday", month=9)] * 3 + [
        dict(day_name="monday ", month=10),
        dict(month=10),
        {},
    ]
    source.add(WIDE.unpartitioned, days)
    source.add(
        TOP_ITEMS, [dict(original_phrasings=[]), dict(original_phrasings=["tea"]), {}]
    )
    table_dfs = {
        table: Warehouse(spark, source).read(table) for table in (WIDE, TOP_ITEMS)
    }
    dictionary_df = build_data_dictionary(
        table_dfs | {USER_ACTIVITIES: create_empty_df(spark, USER_ACTIVITIES)}
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        dictionary_df.collect()
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>",
            get_physical_plan(dictionary_df).partition("== Initial Plan ==")[0],
        )
    assert sorted(re.findall(r"(\w+):", ",".join(read_schemas))) == sorted(
        [*WIDE.columns, *TOP_ITEMS.columns]
    )
    stat_columns = (
        "row_count",
        "null_count",
        "distinct_count",
        "max_length",
        "min_value",
        "max_value",
    )
    assert set(collect_rows(dictionary_df, "column_name", *stat_columns)) >= {
        ("day_name", 6, 2, 2, 7, None, None),
        ("month", 6, 1, 2, None, "9", "10"),
        ("date", 6, 6, 0, None, None, None),
        ("original_phrasings", 3, 1, None, None, None, None),
        ("visit_count", 0, 0, 0, None, None, None),
        ("modification_ratio", 0, 0, None, None, None, None),
    }


@pytest.mark.parametrize(
    ("table", "scans"), [(EXPENSE_CATEGORIES, 1), (SILVER_ENTRIES, 2)]
)
def test_data_dictionary_does_not_rescan_table_per_data_type(
    spark, source, table, scans
):
    source.add(table, [{}])
    assert (
        get_physical_plan(
            build_data_dictionary({table: Warehouse(spark, source).read(table)})
        ).count("FileScan")
        == scans
    )


def test_all_rules_on_a_table_share_one_scan(spark, dirty):
    rules = get_table_rules(SILVER_ENTRIES)
    assert {rule.is_per_row for rule in rules} == {True, False}
    assert (
        get_physical_plan(evaluate(Silver(spark, dirty).entries, rules)).count(
            "FileScan"
        )
        == 1
    )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    max_values_df = df.groupBy("key").agg(F.max("value").alias("highest"))
    below_max_count = F.count_if(F.col("value") < F.col("highest")).alias("lower")
    hot_key_df = (
        lookup_join(df, max_values_df, "key")
        .groupBy("key")
        .agg(below_max_count)
        .filter("lower > 0")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, skew_join_conf):
        assert hot_key_df.collect() == [(0, 29_999)]
    assert "skew=true" in get_physical_plan(hot_key_df)


def test_lookup_join_with_counts_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 96_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 'rice', concat('item', id % 3000)) AS label"
    )
    counts_df = materialize(df.groupBy("label").count(), "labels")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join_with_counts(df, counts_df, "label", "count", 96_000)
        partition_sizes = sorted(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes) == 96_000
    assert partition_sizes[-1] <= 2 * median(partition_sizes)


def test_forward_filling_visits_across_months_reuses_exchange(spark, dirty):
    delays_df = JOBS["visit_to_entry_delay"](spark, dirty)
    delays_df.collect()
    partitioning_pattern = (
        r"hashpartitioning\(username#\d+, activity_created_at#\d+, \d+\)"
    )
    assert re.search(
        f"ReusedExchange .*{partitioning_pattern}", get_physical_plan(delays_df)
    )
