"""Resumable end-to-end pipeline from exported documents to all gold tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bronze.loading import (
    LOADED_COLLECTIONS,
    Collection,
    land_collections,
    load_bronze_table,
)
from tallyhouse.catalog import BRONZE_TABLES, GOLD_TABLES, WIDE, Table
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.gold import refresh_all_gold
from tallyhouse.plans.silver import PRE_GATE_TABLES, refresh_pre_gate_table
from tallyhouse.plans.summary import row_counts
from tallyhouse.quality.rules import DEFAULT_RULES, CheckType, Rule
from tallyhouse.quality.suite import (
    QualityGateError,
    check_stored_tables,
    load_active_rules,
)
from tallyhouse.silver.gate import gate_closed_flag
from tallyhouse.silver.tables import Silver, denorm_wide
from tallyhouse.sources.progress import Progress
from tallyhouse.sources.scratch import tidy
from tallyhouse.sources.warehouse import Warehouse

# Exports always contain some nulls and duplicates, which the gold tables handle. Only out-of-range prices stop a run.
GATE_RULES = tuple(rule for rule in DEFAULT_RULES if rule.check is CheckType.RANGE)


@tidy
def run_end_to_end(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Sequence[Rule] = GATE_RULES,
    use_dq_checks: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Process an export through landing, bronze, silver and the quality gate into the twelve gold tables.

    Returns the row count of every table written, by layer. By default only a price outside 0 to 99999
    fails the gate; ``use_dq_checks`` loads the rules from the ``dq_checks`` table in ``source`` instead. A gate
    failure ends the run before the wide table is built, and raises ``QualityGateError`` if ``strict`` is set.

    An interrupted run is resumed by the next call with the same ``target``, skipping completed tables.
    Once a run has ended, the next call starts a new one.
    """
    rules = load_active_rules(spark, source) if use_dq_checks else rules
    warehouse = Warehouse.for_output(spark, target)
    ended_runs = Progress(warehouse, "end_to_end/ended")
    run_id = f"end-to-end-{len(ended_runs.steps()) + 1}"
    progress = Progress(warehouse, f"end_to_end/{run_id}")

    def load_bronze(collection: Collection) -> None:
        progress.once(
            collection.table.name, lambda: load_bronze_table(warehouse, collection)
        )

    def refresh_silver(table: Table) -> None:
        progress.once(
            table.name, lambda: refresh_pre_gate_table(table, warehouse, warehouse)
        )

    progress.once(
        "landing", lambda: land_collections(source, warehouse, LOADED_COLLECTIONS)
    )
    run_concurrently(spark, load_bronze, LOADED_COLLECTIONS)
    gate_closed_flag(warehouse).set()
    run_concurrently(spark, refresh_silver, PRE_GATE_TABLES)
    layers = dict(bronze=BRONZE_TABLES, silver=PRE_GATE_TABLES)
    failure_counts = (
        {}
        if progress.is_done("gate")
        else check_stored_tables(rules, warehouse, run_id)
    )
    if not failure_counts:
        progress.mark_done("gate")
        gate_closed_flag(warehouse).clear()
        progress.once(
            WIDE.name, lambda: denorm_wide(spark, warehouse.root, warehouse.root)
        )
        refresh_all_gold(
            Silver(spark, warehouse.root, rules_source=source), warehouse, progress
        )
        layers.update(silver=(*PRE_GATE_TABLES, WIDE), gold=GOLD_TABLES)
    ended_runs.mark_done(run_id)
    if failure_counts and strict:
        raise QualityGateError(failure_counts)
    return union_by_name(
        row_counts(warehouse.read, tables).select(F.lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )
