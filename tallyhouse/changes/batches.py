"""Process the change log in batches, ordered by arrival time."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import CONSUMED_FILES, ENTRY_CHANGES, MONTHLY_TOTALS
from tallyhouse.changes.merge import EntryStore, IncrementalAggregate
from tallyhouse.functions.dates import timestamp_ntz_lit, year_month
from tallyhouse.sources.progress import Progress
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse

DEFAULT_NUM_BATCHES = 2


def apply_pending_changes(
    store: EntryStore, source: Warehouse, batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Apply unprocessed change log files to the store in up to ``batches`` equal arrival-time intervals.

    Progress is tracked by file rather than by a timestamp watermark, because a new file may contain changes
    received long ago. A rewritten file is treated as new.
    """
    if batches < 1:
        raise ValueError("Changes are applied in one batch or more.")
    target = store.warehouse
    consumed_table = CONSUMED_FILES.named(f"{store.table.name}_files")
    files_df = source.data_files(ENTRY_CHANGES)
    pending_df = (
        files_df.subtract(target.read(consumed_table))
        if target.is_complete(consumed_table)
        else files_df
    )
    with Scratch(target.spark, "files") as scratch:
        # Collecting the file list is safe: Spark holds every input path on the driver anyway.
        new_files_df, files = scratch.store_and_measure(
            pending_df, F.sort_array(F.collect_list(F.struct("*")))
        )
        if files:
            files_hash = hashlib.sha256(repr(files).encode()).hexdigest()
            progress = Progress(target, f"{store.table.name}/received/{files_hash}")
            _apply_in_batches(
                store,
                source.read_files(ENTRY_CHANGES, [file.path for file in files]),
                batches,
                progress,
            )
            target.append(consumed_table, new_files_df)


def _apply_in_batches(
    store: EntryStore, changes_df: DataFrame, batches: int, progress: Progress
) -> None:
    received_at = F.col("received_at")
    min_ts, max_ts = changes_df.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return
    for end_ts in sorted(
        {
            min_ts + (max_ts - min_ts) * batch_no / batches
            for batch_no in range(1, batches + 1)
        }
    ):
        progress.once(
            f"{end_ts:%Y%m%dT%H%M%S.%f}",
            partial(
                store.apply, changes_df.filter(received_at <= timestamp_ntz_lit(end_ts))
            ),
        )
        changes_df = changes_df.filter(received_at > timestamp_ntz_lit(end_ts))


def _spending_contributions(entries: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return entries.select(
        "paid_by",
        year_month("date").alias("year_month"),
        sign.alias("entry_count"),
        F.when(F.col("price").isNotNull(), sign).otherwise(0).alias("priced_count"),
        (F.zeroifnull("price") * sign).alias("total_spending"),
    )


MONTHLY_SPENDING = IncrementalAggregate(
    MONTHLY_TOTALS, ["paid_by", "year_month"], _spending_contributions
)


def merge_entry_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge new inserts, updates and deletes into the current expenses table and return it.

    This avoids an hourly full reload. The change with the latest event time wins regardless of arrival order,
    so late and duplicate changes are safe. Files not yet applied to ``target`` are processed in ``batches``
    arrival-time intervals, and an interrupted run resumes after its last completed batch.
    """
    store = EntryStore(Warehouse.for_output(spark, target))
    apply_pending_changes(store, Warehouse(spark, source), batches)
    return store.entries()


def incremental_monthly_spending(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update monthly spending per payer, retracting amounts that were edited, moved or deleted.

    Returns one row per payer and month with a non-deleted expense, matching a full recomputation.
    Each batch appends deltas for the affected groups. Batching and restarts work as in
    ``merge_entry_changes``.
    """
    store = EntryStore(Warehouse.for_output(spark, target), MONTHLY_SPENDING)
    apply_pending_changes(store, Warehouse(spark, source), batches)
    total_if_priced = F.when(F.col("priced_count") > 0, F.col("total_spending"))
    return (
        store.totals()
        .withColumn("total_spending", total_if_priced)
        .drop("priced_count")
    )
