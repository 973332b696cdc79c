"""Monitor incoming expenses against the built-in row-level data quality rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import BRONZE_ENTRIES, DAILY_VIOLATIONS
from tallyhouse.functions.dates import cast_to_date
from tallyhouse.operators.reshape import as_rows
from tallyhouse.quality.rules import ENTRY_ROW_RULES
from tallyhouse.silver.cleaning import clean_entries
from tallyhouse.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob


def count_daily_violations(entries: DataFrame) -> DataFrame:
    """Count violations per rule and expense creation date. When streaming, this keeps one state row per day."""
    return (
        entries.groupBy(cast_to_date("entry_created_at").alias("created_on"))
        .agg(
            F.count("*").alias("rows_checked"),
            *(
                F.count_if(rule.is_broken()).alias(f"rule_{rule.id}")
                for rule in ENTRY_ROW_RULES
            ),
        )
        .select(
            "created_on",
            as_rows(
                dict(rule_id=rule.id, violations=F.col(f"rule_{rule.id}"))
                for rule in ENTRY_ROW_RULES
            ),
            "rows_checked",
        )
        .filter(F.col("violations") > 0)
    )


def stream_dq_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts of incoming expenses that violate the built-in null and range rules.

    This surfaces a faulty client within minutes, before the next quality gate runs. The output has one row
    per creation date and violated rule, with that day's total expense count as ``rows_checked``. The counts
    reset after a full refresh of ``bronze_entries``.
    """
    job = StreamJob(spark, DAILY_VIOLATIONS.name, source, target, schedule)
    return job.keep_up_to_date(
        DAILY_VIOLATIONS,
        BRONZE_ENTRIES,
        lambda df: count_daily_violations(clean_entries(df)),
    )
