"""Run data quality checks on tables in every layer, including bronze and gold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.plans.stored import read_or_build_tables
from tallyhouse.quality.rules import SUCCESS, Rule, to_dq_checks, parse_active_rules
from tallyhouse.quality.suite import check_and_log, evaluate_stored
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.scratch import Scratch, tidy
from tallyhouse.sources.warehouse import Warehouse

AUDIT_RULES = (
    Rule(1, catalog.BRONZE_USERS, "UNIQUE", "username"),
    Rule(
        2,
        catalog.BRONZE_ACTIVITIES,
        "DUPLICATE",
        "username, activity, activity_created_at, date",
    ),
    Rule(3, catalog.WIDE, "NULL", "username"),
    Rule(4, catalog.WIDE, "NULL", "year_month"),
    Rule(5, catalog.WIDE, "DUPLICATE", "paid_by, entry_created_at, items, price"),
    Rule(6, catalog.DEBT_LEDGER, "DUPLICATE", "debtor, creditor, year_month"),
    Rule(7, catalog.DEBT_LEDGER, "NULL", "net_balance"),
    Rule(
        8,
        catalog.SPENDING_PER_USER_MONTHLY,
        "RANGE",
        "total_spending",
        range_check=True,
        lower=0,
    ),
    Rule(
        9,
        catalog.USER_MONTHLY_SHARE,
        "RANGE",
        "user_monthly_share",
        range_check=True,
        lower=0,
        upper=100,
    ),
    Rule(
        10,
        catalog.USER_ENGAGEMENT,
        "RANGE",
        "active_days",
        range_check=True,
        lower=1,
        upper=7,
    ),
    Rule(
        11,
        catalog.USER_ACTIVITIES,
        "RANGE",
        "modification_ratio",
        range_check=True,
        lower=0,
        upper=1,
    ),
)


def run_audit(
    spark: SparkSession, source: str, dq_checks: DataFrame, log_warehouse: Warehouse
) -> DataFrame:
    """Run the active rules in ``dq_checks`` against tables in any layer, and log the results."""
    rules = parse_active_rules(dq_checks, catalog.LAYER_BY_TABLE)
    with Scratch(spark, "audit") as scratch:
        tables = read_or_build_tables(
            spark, source, {rule.table for rule in rules}, scratch, audit=True
        )
        results = check_and_log(rules, tables.get, log_warehouse, judge=evaluate_stored)
    table_passed = F.bool_and(F.col("result") == SUCCESS).over(
        Window.partitionBy("table_name")
    )
    return results.select(
        "id", "table_name", "result", table_passed.alias("table_passed")
    )


@tidy
def dq_audit_layers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    use_dq_checks: bool = False,
) -> DataFrame:
    """Run data quality rules on bronze, silver and gold, log each result, and report pass or fail per table.

    Eleven built-in rules check key integrity and value ranges; ``use_dq_checks`` runs the configured rules
    instead. Tables are checked as stored in ``source``, and missing silver or gold tables are built temporarily.
    Results are formatted and logged as in ``dq_run_suite``. Failed checks do not raise.
    """
    checks = (
        open_table_source(spark, source).read(catalog.DQ_CHECKS)
        if use_dq_checks
        else to_dq_checks(spark, AUDIT_RULES)
    )
    return run_audit(spark, source, checks, Warehouse.for_output(spark, target))
