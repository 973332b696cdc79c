"""Incrementally maintain the current expenses table and its aggregates from batches of changes."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import CURRENT_ENTRIES, Table
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.parsing import parse_day, parse_price
from tallyhouse.sources.progress import Progress
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import (
    Warehouse,
    partition_filter,
    create_empty_df,
    collect_partition_values,
)

# Expenses are partitioned by ID range, about 1 GB each. Most changes affect recent IDs, so a batch
# scans few partitions. Ranges wrap around, which caps the partition count regardless of the ID values.
IDS_PER_RANGE = 2**24
MAX_RANGES = 512
# With hourly batches, the tables are compacted once a day.
COMPACT_AFTER = 24

_COMPACTED = "compacted"


@dataclass(frozen=True, eq=False)
class IncrementalAggregate:
    """An incrementally maintained table of sums over non-deleted expenses, grouped by ``keys``.

    ``contributions`` maps expenses to additive rows of the table, with each measure multiplied by the
    expense's ``sign``. A group's total is the sum of its stored rows.
    """

    table: Table
    keys: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]

    def summed(self, df: DataFrame) -> DataFrame:
        """Sum the measures by key, dropping groups whose measures are all zero."""
        measures = [
            name for name in self.table.columns if name not in (*self.keys, "batch")
        ]
        sums = (
            F.sum(name).cast(self.table.columns[name]).alias(name) for name in measures
        )
        return (
            df.groupBy(*self.keys)
            .agg(*sums)
            .filter(" OR ".join(f"{name} != 0" for name in measures))
        )


class EntryStore:
    """Merge-on-read store for the current version of each expense, with an optional aggregate table.

    The change with the latest event time wins regardless of arrival order, and ties go to the highest change
    ID. Deleted expenses are kept as tombstones so a late-arriving older change cannot restore them. Results
    are therefore independent of batch boundaries, and applying a batch is idempotent.

    Each batch appends its new current versions and aggregate deltas under a unique batch ID. Those rows
    become visible only once the ID is committed to the log, so both tables update atomically. After
    ``compact_after`` batches, each table is compacted to one row per key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        totals: IncrementalAggregate | None = None,
        compact_after: int = COMPACT_AFTER,
    ):
        self.warehouse = warehouse
        self._totals = totals
        self._compact_after = compact_after
        # Deltas are computed against the versions already aggregated, so each aggregate has its own entries table.
        self.table = (
            CURRENT_ENTRIES.named(f"{totals.table.name}_entries")
            if totals
            else CURRENT_ENTRIES
        )
        self._log = Progress(warehouse, f"{self.table.name}/batches")

    def entries(self) -> DataFrame:
        """Return the current expenses, excluding tombstones."""
        return (
            self._current().filter(~F.col("is_deleted")).drop("is_deleted", "id_range")
        )

    def totals(self) -> DataFrame:
        """Return the current totals, excluding groups whose measures are all zero."""
        return self._totals.summed(self._stored(self._totals.table))

    def apply(self, changes_df: DataFrame) -> None:
        """Merge a batch of ``entry_changes`` rows, writing rows only for the expenses that change."""
        batch_id = self._next_name(uuid.uuid4().hex)
        with Scratch(self.warehouse.spark, "merge") as scratch:
            incoming_df = scratch.store(
                _get_latest_versions(_changes_to_versions(changes_df))
            )
            pruned_df = self._stored(self.table).filter(
                partition_filter(
                    self.table, collect_partition_values(self.table, incoming_df)
                )
            )
            existing_df = _get_latest_versions(
                pruned_df.drop("batch").join(incoming_df, "entry_id", "left_semi")
            )
            deltas_df = scratch.store(_compute_signed_deltas(existing_df, incoming_df))
            if deltas_df.isEmpty():
                return
            rows_by_table = {self.table: deltas_df.filter("sign = 1").drop("sign")}
            if totals := self._totals:
                rows_by_table[totals.table] = totals.summed(
                    totals.contributions(deltas_df.filter(~F.col("is_deleted")))
                )

            def append_batch(table: Table) -> None:
                self.warehouse.append(
                    table, rows_by_table[table].withColumn("batch", F.lit(batch_id))
                )

            run_concurrently(self.warehouse.spark, append_batch, rows_by_table)
        self._log.mark_done(batch_id)
        if len(self._recent_batches()) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the tables to one row per key. Query results stay the same throughout."""
        self.warehouse.replace(self.table, self._current())
        if self._totals:
            self.warehouse.replace(self._totals.table, self.totals())
        self._log.mark_done(self._next_name(_COMPACTED))

    def _next_name(self, suffix: str) -> str:
        return f"{len(self._log.steps()):010}-{suffix}"

    def _recent_batches(self) -> list[str]:
        return list(
            takewhile(
                lambda name: not name.endswith(_COMPACTED),
                sorted(self._log.steps(), reverse=True),
            )
        )

    def _stored(self, table: Table) -> DataFrame:
        """Read a table's compacted rows (null ``batch``) and the rows committed since the last compaction."""
        if not self.warehouse.is_complete(table):
            return create_empty_df(self.warehouse.spark, table)
        return self.warehouse.read(table).filter(
            F.col("batch").isNull() | F.col("batch").isin(self._recent_batches())
        )

    def _current(self) -> DataFrame:
        stored_df = self._stored(self.table)
        is_compacted = F.col("batch").isNull()
        recent_df = _get_latest_versions(stored_df.filter(~is_compacted))
        return (
            stored_df.filter(is_compacted)
            .join(recent_df, "entry_id", "left_anti")
            .unionByName(recent_df)
            .drop("batch")
        )


def _changes_to_versions(changes_df: DataFrame) -> DataFrame:
    return changes_df.select(
        "entry_id",
        "change_id",
        "changed_at",
        "doc.*",
        (F.col("op") == "delete").alias("is_deleted"),
        F.expr(f"int(pmod(entry_id div {IDS_PER_RANGE}, {MAX_RANGES}))").alias(
            "id_range"
        ),
    ).withColumns(
        {"date": parse_day(F.col("date")), "price": parse_price(F.col("price"))}
    )


def _version_sort_key(version: Column) -> Column:
    return F.struct(
        version["changed_at"].alias("time"), version["change_id"].alias("id")
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    version = F.struct(*(name for name in versions_df.columns if name != "entry_id"))
    latest = F.max_by(version, _version_sort_key(version))
    return (
        versions_df.groupBy("entry_id")
        .agg(latest.alias("latest"))
        .select("entry_id", "latest.*")
    )


def _compute_signed_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming versions that become current (``sign`` 1) and the existing ones they supersede (``sign`` -1)."""
    old = F.col("old")
    new = F.col("new")
    version = F.struct(*incoming_df.columns)
    joined_df = incoming_df.select(
        "entry_id", version.withField("sign", F.lit(1)).alias("new")
    ).join(
        existing_df.select(
            "entry_id", version.withField("sign", F.lit(-1)).alias("old")
        ),
        "entry_id",
        "left",
    )
    return joined_df.filter(
        old.isNull() | (_version_sort_key(new) > _version_sort_key(old))
    ).select(F.inline(F.array_compact(F.array(new, old))))
