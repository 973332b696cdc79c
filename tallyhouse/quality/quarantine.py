"""Quarantine expenses that violate the built-in rules, so that valid rows can pass the quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import BRONZE_ENTRIES, QUARANTINED_ENTRIES, SILVER_ENTRIES
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.reshape import repeat_rows
from tallyhouse.quality.rules import ENTRY_ROW_RULES, CheckType, get_table_rules
from tallyhouse.silver.cleaning import clean_entries, count_copies
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

(COPY_RULE,) = (
    rule
    for rule in get_table_rules(SILVER_ENTRIES)
    if rule.check is CheckType.DUPLICATE
)


def split_by_rules(counted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct expenses, each with a ``copies`` count, into valid and rejected rows.

    Rejected rows include their ``failed_rules``. Among identical rows, all but one fail the duplicate rule.
    """
    failed_rule_ids = F.array_compact(
        F.array(*(F.when(rule.is_broken(), rule.id) for rule in ENTRY_ROW_RULES))
    )
    checked_df = counted_df.withColumn("failed_rules", failed_rule_ids)
    is_valid = F.array_size("failed_rules") == 0
    duplicates_df = checked_df.withColumns(
        {
            "copies": F.col("copies") - 1,
            "failed_rules": F.sort_array(F.array_append("failed_rules", COPY_RULE.id)),
        }
    )
    rejected_df = (
        checked_df.filter(~is_valid)
        .drop("copies")
        .unionByName(repeat_rows(duplicates_df, "copies"))
    )
    return checked_df.filter(is_valid).drop("copies", "failed_rules"), rejected_df


def quarantine_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh ``silver_entries`` with valid expenses and quarantine the rest with their failure reasons.

    This keeps a few invalid rows from blocking the valid ones at the quality gate. Returns the quarantined
    rows with the IDs of the built-in rules they violate. Among identical rows, one is validated normally
    and the others are rejected as duplicates. No rows are lost.
    """
    silver = Warehouse.for_output(spark, target)
    entries = clean_entries(
        open_table_source(spark, source).read(BRONZE_ENTRIES, audit=True)
    )
    with Scratch(spark, "quarantine") as scratch:
        valid_df, rejected_df = split_by_rules(
            scratch.store(count_copies(entries, "entry_created_at"))
        )
        outputs = {SILVER_ENTRIES: valid_df, QUARANTINED_ENTRIES: rejected_df}
        run_concurrently(
            spark, lambda table: silver.replace(table, outputs[table]), outputs
        )
    checked_columns = dict.fromkeys(
        column for rule in ENTRY_ROW_RULES for column in rule.columns
    )
    return silver.read(QUARANTINED_ENTRIES).select(*checked_columns, "failed_rules")
