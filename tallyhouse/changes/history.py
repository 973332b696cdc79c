"""Expense version history, edit frequency and time-to-edit metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bronze.loading import ENTRIES
from tallyhouse.catalog import (
    ENTRY_CHANGES,
    ENTRY_HISTORY,
    SOURCE_DOCS,
    TOTAL_TYPE,
    TIMESTAMP_NTZ,
)
from tallyhouse.functions import money
from tallyhouse.functions.dates import (
    minutes_between,
    month_label,
    month_number,
    year_month,
)
from tallyhouse.functions.documents import (
    elements,
    field_text,
    field_values,
    with_json_fields,
)
from tallyhouse.functions.parsing import parse_day, parse_price
from tallyhouse.operators.medians import medians
from tallyhouse.operators.running import RunningAggregate, with_running_aggregates
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.scratch import tidy
from tallyhouse.sources.warehouse import Warehouse


def build_validity_periods(changes_df: DataFrame, *fields: str) -> DataFrame:
    """Build SCD Type 2 expense versions, each valid until the next change, which may be a delete.

    Each version includes the parsed ``price`` and the raw values of any additional document ``fields``.
    """
    is_upsert = F.col("op") != "delete"
    doc_columns = (f"doc.{field}" for field in ("price", *fields))
    return (
        with_running_aggregates(
            changes_df.select(
                "change_id", "entry_id", "op", "changed_at", *doc_columns
            ).distinct(),
            ["entry_id"],
            ["changed_at", "change_id"],
            version_no=RunningAggregate(F.sum, is_upsert.cast("int"), inclusive=True),
            valid_to=RunningAggregate(F.min, F.col("changed_at"), backwards=True),
        )
        .filter(is_upsert)
        .withColumns(
            {
                "is_current": F.col("valid_to").isNull(),
                "price": parse_price(F.col("price")),
            }
        )
        .withColumnRenamed("changed_at", "valid_from")
        .drop("op")
    )


def compute_monthly_restatements(changes_df: DataFrame) -> DataFrame:
    """Compare the count and total of the expenses dated in each month at month-end close with their current values."""
    month_end = (F.last_day("date") + 1).cast(TIMESTAMP_NTZ)
    is_current = F.col("is_current")
    is_valid_at_close = (F.col("valid_from") < month_end) & (
        is_current | (F.col("valid_to") >= month_end)
    )
    return (
        build_validity_periods(changes_df, "date")
        .withColumn("date", parse_day(F.col("date")))
        .filter(F.col("date").isNotNull())
        .groupBy(year_month("date").alias("year_month"))
        .agg(
            F.count_if(is_valid_at_close).alias("entries_at_close"),
            money.sum_or_zero(F.when(is_valid_at_close, F.col("price"))).alias(
                "total_at_close"
            ),
            F.count_if(is_current).alias("entries_now"),
            money.sum_or_zero(F.when(is_current, F.col("price"))).alias("total_now"),
        )
        .filter(F.col("entries_at_close") + F.col("entries_now") > 0)
        .withColumn(
            "restated_by",
            (F.col("total_now") - F.col("total_at_close")).cast(TOTAL_TYPE),
        )
    )


def explode_nested_versions(documents_df: DataFrame) -> DataFrame:
    """Explode each edited expense document into its previous and current versions, with price changes.

    Each document contains all of its versions, so they are compared within the row without a shuffle.
    """

    def parse_version(version: Column) -> Column:
        return field_values(version, "items", "price")

    pos = F.col("place")
    prev_versions = F.col("earlier")
    versions = F.when(
        F.array_size(prev_versions) > 0,
        F.transform(F.array_append(prev_versions, F.col("body")), parse_version),
    )
    price = parse_price(F.col("version.price"))
    prev_price = parse_price(F.get("versions", pos - 1)["price"])
    return (
        with_json_fields(documents_df.select("doc_id", "body"))
        .withColumn("earlier", elements(field_text("previous_versions")))
        .select("doc_id", versions.alias("versions"))
        .select("*", F.posexplode_outer("versions").alias("place", "version"))
        .filter(pos.isNotNull())
        .select(
            "doc_id",
            (pos + 1).alias("version_no"),
            (pos + 1 == F.array_size("versions")).alias("is_current"),
            "version.items",
            price.alias("price"),
            (price - prev_price).cast(TOTAL_TYPE).alias("price_change"),
        )
    )


def compute_monthly_edit_stats(entries_df: DataFrame) -> DataFrame:
    """Compute the share of edited expenses and the median minutes from creation to edit, per creation month."""
    created_at = F.col("entry_created_at")
    updated_at = F.col("entry_updated_at")
    return medians(
        entries_df.withColumn("month", month_number(created_at)),
        ["month"],
        F.when(updated_at >= created_at, minutes_between(created_at, updated_at)),
        entry_count=F.count("*"),
        modified_count=F.count(updated_at),
    ).select(
        month_label("month").alias("year_month"),
        "entry_count",
        "modified_count",
        (F.col("modified_count") / F.col("entry_count")).alias("modified_share"),
        F.col("median").alias("median_minutes_to_update"),
    )


@tidy
def entry_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the SCD Type 2 expense history table used for point-in-time lookups.

    Returns one row per insert or update in the change log, valid from its event time (inclusive) to the
    expense's next change (exclusive). The last version of a deleted expense is closed and not current.
    """
    versions_df = build_validity_periods(
        open_table_source(spark, source).read(ENTRY_CHANGES), "paid_by"
    )
    return Warehouse.for_output(spark, target).replace(
        ENTRY_HISTORY, versions_df.select(*ENTRY_HISTORY.columns)
    )


@tidy
def spending_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Report how much each month's spending has been restated since month-end close.

    Backdated, edited and deleted expenses change totals after they are first reported. Returns one row per
    month that has dated expenses now or had them at close, with the count and total at both points.
    Changes take effect at event time, not arrival time.
    """
    return compute_monthly_restatements(
        open_table_source(spark, source).read(ENTRY_CHANGES)
    )


def entry_version_history(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the previous versions nested in expense documents into an audit trail of price changes.

    Returns one row per version of each edited document, numbered from oldest to current. ``price_change``
    is the difference from the previous version, or null if either price is unknown.
    """
    return explode_nested_versions(
        open_table_source(spark, source)
        .read(SOURCE_DOCS)
        .filter(F.col("collection") == ENTRIES.name)
    )


@tidy
def entry_change_tracking(spark: SparkSession, source: str) -> DataFrame:
    """Report the monthly edit rate and time to edit for expenses.

    Returns one row per creation month, with the share of edited expenses and the exact median minutes from
    creation to edit. Edits timestamped before the expense was created are excluded from the median.
    """
    return compute_monthly_edit_stats(Silver(spark, source).entries)
