"""Entry point for the silver layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import CALENDAR, CLEANED_TABLES, WIDE, Table
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.reshape import create_literal_df, union_by_name
from tallyhouse.quality.rules import DEFAULT_RULES, Rule, get_table_rules
from tallyhouse.quality.suite import (
    QualityGateError,
    check_stored_tables,
    load_active_rules,
)
from tallyhouse.silver.calendar import build_calendar
from tallyhouse.silver.gate import gate_closed_flag
from tallyhouse.silver.tables import denorm_wide, refresh_cleaned_table
from tallyhouse.sources.inputs import TableSource, open_table_source
from tallyhouse.sources.warehouse import Warehouse

PRE_GATE_TABLES = (CALENDAR, *CLEANED_TABLES)


def refresh_pre_gate_table(
    table: Table, bronze: TableSource, silver: Warehouse
) -> None:
    """Refresh the calendar or one of the cleaned tables."""
    if table is CALENDAR:
        silver.replace(CALENDAR, build_calendar(silver.spark))
    else:
        refresh_cleaned_table(table, bronze, silver)


def run_silver(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    use_dq_checks: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Refresh and validate the calendar and the cleaned tables, then build the wide table if all checks pass.

    Returns each table's status, row count, and number of rules run and failed. Uses the built-in rules by
    default, or those configured in ``source`` if ``use_dq_checks`` is set. All results are logged before the
    quality gate is evaluated. A table that violates a rule is marked ``failed`` and the wide table ``blocked``:
    any existing wide table is kept, and no gold job derives a new one in ``target``. A gate failure raises
    ``QualityGateError`` only if ``strict`` is set.
    """
    rules = load_active_rules(spark, source) if use_dq_checks else rules
    bronze = open_table_source(spark, source)
    silver = Warehouse.for_output(spark, target)
    gate_closed_flag(silver).set()
    run_concurrently(
        spark,
        lambda table: refresh_pre_gate_table(table, bronze, silver),
        PRE_GATE_TABLES,
    )
    failure_counts = check_stored_tables(rules, silver)
    if failure_counts and strict:
        raise QualityGateError(failure_counts)

    def summarize_table(table: Table) -> DataFrame:
        return silver.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit("failed" if failure_counts[table.name] else "ok").alias("status"),
            F.count("*").alias("row_count"),
            F.lit(len(get_table_rules(table, rules))).alias("rules_run"),
            F.lit(failure_counts[table.name]).alias("rules_failed"),
        )

    if failure_counts:
        wide_summary = create_literal_df(
            spark,
            [dict(table_name=WIDE.name, status="blocked", rules_run=0, rules_failed=0)],
        )
    else:
        gate_closed_flag(silver).clear()
        denorm_wide(spark, silver.root, silver.root)
        wide_summary = summarize_table(WIDE)
    return union_by_name([*map(summarize_table, PRE_GATE_TABLES), wide_summary])
