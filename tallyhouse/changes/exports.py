"""Derive changes by diffing two full expense snapshots, for sources without a change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import ENTRY_EXPORT, EXPORT_CHANGES
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.warehouse import Warehouse

FIELDS = [name for name in ENTRY_EXPORT.columns if name != "entry_id"]


def diff_snapshots(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes from ``older`` to ``newer``. ``entry_id`` must be unique in each."""
    old, new = F.col("old"), F.col("new")
    field_diffs = (
        F.when(~old[name].eqNullSafe(new[name]), F.lit(name)) for name in FIELDS
    )
    op = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    changed_fields = F.when(
        op == "update", F.array_compact(F.array(*field_diffs))
    ).otherwise(F.array())
    return (
        older.select("entry_id", F.struct(*FIELDS).alias("old"))
        .join(
            newer.select("entry_id", F.struct(*FIELDS).alias("new")), "entry_id", "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "entry_id", op.alias("op"), changed_fields.alias("changed_fields"), "new.*"
        )
    )


def diff_entry_exports(
    spark: SparkSession, source: str, older: str, target: str | None = None
) -> DataFrame:
    """Derive inserts, updates and deletes from two full exports and refresh ``export_changes``.

    ``source`` and ``older`` each contain an ``entry_export`` table. Returns one row per changed expense, with
    its new values and, for updates, the names of the changed fields. Comparisons are exact, null-safe and
    sensitive to array order. Edits with no net effect produce no row.
    """
    export_dfs = (
        open_table_source(spark, path).read(ENTRY_EXPORT) for path in (older, source)
    )
    return Warehouse.for_output(spark, target).replace(
        EXPORT_CHANGES, diff_snapshots(*export_dfs)
    )
