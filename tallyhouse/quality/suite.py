"""Run data quality rules, log one result per rule, and block downstream stages on failure."""

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import (
    CLEANED_TABLES,
    DQ_CHECKS,
    DQ_RESULTS,
    LAYER_BY_TABLE,
    Table,
)
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.operators.repeats import possible_repeats
from tallyhouse.operators.reshape import as_rows, create_literal_df, union_by_name
from tallyhouse.quality.rules import (
    DEFAULT_RULES,
    SUCCESS,
    CheckType,
    Rule,
    parse_active_rules,
    get_table_rules,
)
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.warehouse import Warehouse, create_empty_df

logger = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when at least one quality rule fails. The results are already logged in ``dq_results``."""

    def __init__(self, failure_counts: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{count} failed on {table}"
                for table, count in sorted(failure_counts.items())
            )
        )


def evaluate(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate rules that all target ``rows`` and return one ``result`` per rule.

    The input is scanned once regardless of the number of rules, and shuffled once if there are any
    uniqueness or duplicate checks.
    """
    errors = {rule: error for rule in rules if (error := rule.defect(rows.schema))}
    valid_rules = [rule for rule in rules if rule not in errors]
    results = []
    if errors:
        results.append(
            create_literal_df(
                rows.sparkSession, (_build_result_row(*item) for item in errors.items())
            )
        )
    if not all(rule.is_per_row for rule in valid_rules):
        results.append(_count_grouped_violations(rows, valid_rules))
    elif valid_rules:
        results.append(
            _count_violations(
                rows, {rule: F.count_if(rule.is_broken()) for rule in valid_rules}
            )
        )
    return union_by_name(results)


def evaluate_stored(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Like :func:`evaluate`, for input that is cheaper to rescan than to shuffle.

    Duplicate checks run only on rows prefiltered as duplicate candidates.
    """
    duplicate_rules = [
        rule
        for rule in rules
        if rule.check is CheckType.DUPLICATE and not rule.defect(rows.schema)
    ]
    results = [
        evaluate(
            possible_repeats(rows, columns),
            [rule for rule in duplicate_rules if rule.columns == columns],
        )
        for columns in dict.fromkeys(rule.columns for rule in duplicate_rules)
    ]
    if other_rules := [rule for rule in rules if rule not in duplicate_rules]:
        results.append(evaluate(rows, other_rules))
    return union_by_name(results)


def _count_grouped_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations using grouping sets.

    Each uniqueness or duplicate rule groups by its own columns. All row-level rules share one grouping set,
    keyed on their violation flags.
    """
    row_rules = [rule for rule in rules if rule.is_per_row]
    keys_by_rule = {
        rule: ("_broken",) if rule.is_per_row else rule.columns for rule in rules
    }
    grouping_sets = sorted(set(keys_by_rule.values()))
    columns = sorted(set().union(*grouping_sets))
    flagged_df = rows.withColumn(
        "_broken", F.array(*(rule.is_broken() for rule in row_rules))
    )
    grouped_df = flagged_df.groupingSets(grouping_sets, *columns).agg(
        F.count("*").alias("_rows"),
        *((F.grouping(name) == 0).alias(f"_by_{name}") for name in columns),
    )

    def count_rule_violations(rule: Rule) -> Column:
        in_grouping_set = F.expr(
            " AND ".join(
                f"_by_{name} = {name in keys_by_rule[rule]}" for name in columns
            )
        )
        if rule.is_per_row:
            return F.sum(
                F.when(
                    in_grouping_set & F.col("_broken")[row_rules.index(rule)],
                    F.col("_rows"),
                )
            )
        if rule.check is CheckType.DUPLICATE:
            return F.count_if(in_grouping_set & (F.col("_rows") > 1))
        return F.sum(
            F.when(
                in_grouping_set,
                F.col("_rows") - F.col(rule.columns[0]).isNotNull().cast("int"),
            )
        )

    return _count_violations(
        grouped_df, {rule: count_rule_violations(rule) for rule in rules}
    )


def _count_violations(rows: DataFrame, count_exprs: dict[Rule, Column]) -> DataFrame:
    def format_result(rule: Rule, count: Column) -> Column:
        return F.when(count > 0, F.format_string(rule.check.value, count)).otherwise(
            SUCCESS
        )

    return rows.agg(F.array(*count_exprs.values()).alias("counts")).select(
        as_rows(
            _build_result_row(rule, format_result(rule, F.col("counts")[i]))
            for i, rule in enumerate(count_exprs)
        )
    )


def _build_result_row(rule: Rule, result: Column | str) -> dict[str, object]:
    return dict(
        id=F.lit(rule.id).cast("bigint"),
        table_name=rule.table.name,
        result=result,
        comments=rule.comment,
    )


def check_and_log(
    rules: Sequence[Rule],
    read_table: Callable[[Table], DataFrame],
    warehouse: Warehouse,
    run_id: str | None = None,
    judge: Callable[[DataFrame, Sequence[Rule]], DataFrame] = evaluate,
) -> DataFrame:
    """Evaluate the rules, append the results to ``dq_results`` and return them.

    Earlier runs are retained, and the append is idempotent per ``run_id``. Nothing is written if there
    are no rules.
    """
    if not rules:
        return create_empty_df(warehouse.spark, DQ_RESULTS)
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    tables = dict.fromkeys(rule.table for rule in rules)
    results = union_by_name(
        judge(read_table(table), get_table_rules(table, rules)) for table in tables
    )
    run_columns = dict(
        execution_date=timestamp_ntz_lit(datetime.now(UTC).replace(tzinfo=None)),
        run_id=F.lit(run_id),
    )
    return warehouse.append_batch(DQ_RESULTS, results.withColumns(run_columns), run_id)


def check_stored_tables(
    rules: Sequence[Rule], warehouse: Warehouse, run_id: str | None = None
) -> Counter[str]:
    """Check a warehouse's tables, log the results there, and count the failures. Rules may target audit columns."""
    return count_failures(
        check_and_log(
            rules, lambda table: warehouse.read(table, audit=True), warehouse, run_id
        )
    )


def count_failures(results: DataFrame) -> Counter[str]:
    """Count failed rules per table. Rules that could not run count as failures."""
    failures = results.filter(F.col("result") != SUCCESS).collect()
    for row in failures:
        logger.info("Rule %d, the %s, gave %s", row.id, row.comments, row.result)
    return Counter(row.table_name for row in failures)


def enforce_quality_gate(results: DataFrame) -> None:
    """Raise :class:`QualityGateError` unless every rule passed."""
    if failure_counts := count_failures(results):
        raise QualityGateError(failure_counts)


def load_active_rules(
    spark: SparkSession, source: str, tables: Iterable[Table] = CLEANED_TABLES
) -> list[Rule]:
    """Load the active rules for ``tables`` from the source's ``dq_checks`` table."""
    return parse_active_rules(open_table_source(spark, source).read(DQ_CHECKS), tables)


def _run(
    spark: SparkSession,
    source: str,
    target: str | None,
    rules: Sequence[Rule],
    strict: bool,
) -> DataFrame:
    results = check_and_log(
        rules, Silver(spark, source).as_written, Warehouse.for_output(spark, target)
    )
    if strict:
        enforce_quality_gate(results)
    return results


def dq_run_suite(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    all_layers: bool = False,
) -> DataFrame:
    """Run the active rules in ``dq_checks`` on the silver tables, and log a result for each.

    Rules check nulls, uniqueness, duplicate combinations or value ranges on any column, including the audit
    columns ``created_at`` and ``created_by``. Each result is appended to ``dq_results`` as ``SUCCESS``, a
    violation with its count, or an error code if the rule could not run. With ``strict``, a failed rule
    raises an error after the results are logged. With ``all_layers``, rules on bronze, the calendar, the
    wide table and gold also run; gold tables must already be materialized.
    """
    rules = load_active_rules(
        spark, source, LAYER_BY_TABLE if all_layers else CLEANED_TABLES
    )
    return _run(spark, source, target, rules, strict).select("id", "result", "comments")


def dq_default_rules(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the 19 built-in rules on the silver tables, and log a result for each.

    The rules require unique usernames, no nulls in the columns that reports depend on, prices from 0 to
    99999, and no duplicate expenses. Results are formatted and logged as in ``dq_run_suite``.
    """
    return _run(spark, source, target, DEFAULT_RULES, strict).select(
        "id", "table_name", "result"
    )
