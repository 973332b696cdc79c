"""Access to the silver tables in a directory, and the jobs that refresh individual tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.catalog import Table
from tallyhouse.operators.keywords import KeywordRules
from tallyhouse.silver.calendar import build_calendar
from tallyhouse.silver.cleaning import (
    clean_activities,
    clean_entries,
    clean_users,
    parse_activities,
)
from tallyhouse.silver.gate import ClosedGateError, gate_closed_flag
from tallyhouse.silver.wide import build_wide_table
from tallyhouse.sources.inputs import TableSource, open_table_source
from tallyhouse.sources.keywords import keyword_rules
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse, conform_to_schema

_CLEANING_SPECS: dict[Table, tuple[Table, Callable[[DataFrame], DataFrame]]] = {
    catalog.SILVER_USERS: (catalog.BRONZE_USERS, clean_users),
    catalog.SILVER_ENTRIES: (catalog.BRONZE_ENTRIES, clean_entries),
    catalog.SILVER_ACTIVITIES: (catalog.BRONZE_ACTIVITIES, clean_activities),
}


class Silver:
    """Provides silver tables to jobs and reports, without audit columns.

    Materialized tables are read from the source directory. The rest are derived from bronze within the
    caller's query plan, so column pruning limits parsing to the required columns. Keyword rules come
    from the same directory unless ``rules_source`` overrides it. The wide table cannot be derived while
    the quality gate is closed, unless ``past_gate`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        rules_source: str | None = None,
        past_gate: bool = False,
    ):
        self._spark = spark
        self._past_gate = past_gate
        self._tables = open_table_source(spark, source)
        self._rules_source = rules_source or source
        self._held: dict[Table, DataFrame] = {}

    @cached_property
    def users(self) -> DataFrame:
        return self.rows(catalog.SILVER_USERS)

    @cached_property
    def entries(self) -> DataFrame:
        return self.rows(catalog.SILVER_ENTRIES)

    @cached_property
    def activities(self) -> DataFrame:
        return self.rows(catalog.SILVER_ACTIVITIES)

    @cached_property
    def activities_with_repeats(self) -> DataFrame:
        """Activities that may contain duplicates. Skips the deduplication shuffle for callers that tolerate them."""
        if self._tables.is_complete(catalog.SILVER_ACTIVITIES):
            return self.activities
        return parse_activities(self._tables.read(catalog.BRONZE_ACTIVITIES))

    @cached_property
    def calendar(self) -> DataFrame:
        return build_calendar(self._spark)

    @cached_property
    def wide(self) -> DataFrame:
        return self.rows(catalog.WIDE)

    @cached_property
    def keyword_rules(self) -> KeywordRules:
        return keyword_rules(self._spark, self._rules_source)

    def rows(self, table: Table) -> DataFrame:
        """Read a silver table, or derive it if it is not materialized. Tables in other layers must already exist."""
        if table in self._held:
            return self._held[table]
        return (
            self.derived(table) if self._is_derived(table) else self._tables.read(table)
        )

    def as_written(self, table: Table) -> DataFrame:
        """Like :meth:`rows`, but including the audit columns that the table has, or would have once written."""
        if not self._is_derived(table):
            return self._tables.read(table, audit=True)
        return (
            build_cleaned_table(table, self._tables)
            if table in _CLEANING_SPECS
            else conform_to_schema(self.derived(table), table)
        )

    def _is_derived(self, table: Table) -> bool:
        return catalog.LAYER_BY_TABLE[
            table
        ] == "silver" and not self._tables.is_complete(table)

    def derived(self, table: Table) -> DataFrame:
        """Derive a table from its current inputs, ignoring any materialized version of the table itself."""
        if table is catalog.CALENDAR:
            return self.calendar
        if table is catalog.WIDE:
            return self.widened(self.entries)
        bronze_table, clean = _CLEANING_SPECS[table]
        return clean(self._tables.read(bronze_table))

    def widened(
        self, entries: DataFrame, search_filter: Column | None = None
    ) -> DataFrame:
        """Denormalize the given expenses with :func:`build_wide_table`."""
        if (
            isinstance(self._tables, Warehouse)
            and not self._past_gate
            and gate_closed_flag(self._tables).is_set()
        ):
            raise ClosedGateError(
                f"The cleaned tables in {self._tables.root} have not passed their quality rules."
            )
        return build_wide_table(
            entries, self.activities, self.users, self.calendar, search_filter
        )

    @contextmanager
    def shared(self, table: Table, *columns: str) -> Iterator[DataFrame]:
        """Yield a table, or selected columns, for reuse within the context, deriving it at most once."""
        if table in self._held or self._tables.is_complete(table):
            yield self.rows(table)
        else:
            with Scratch(self._spark, table.name) as scratch:
                yield scratch.store(
                    self.derived(table).select(*columns or table.columns)
                )

    def hold(self, table: Table, df: DataFrame) -> None:
        """Register a materialized DataFrame to serve subsequent reads of a table."""
        self._held[table] = df

    @contextmanager
    def holding(self, table: Table, *columns: str) -> Iterator[None]:
        """Like :meth:`shared`, but for every job that reads the table from this instance within the context."""
        with self.shared(table, *columns) as df:
            self.hold(table, df)
            try:
                yield
            finally:
                del self._held[table]


def build_cleaned_table(table: Table, bronze: TableSource) -> DataFrame:
    """Build one of the three cleaned tables, preserving the audit columns from bronze."""
    bronze_table, clean = _CLEANING_SPECS[table]
    return clean(bronze.read(bronze_table, audit=True))


def refresh_cleaned_table(
    table: Table, bronze: TableSource, silver: Warehouse
) -> DataFrame:
    return silver.replace(table, build_cleaned_table(table, bronze))


def silver_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the typed table of sign-ups.

    Writes one row per bronze row, so duplicate usernames remain for the quality rules to detect. A blank
    ``admin`` becomes false, and unparseable timestamps and flags become null.
    """
    return refresh_cleaned_table(
        catalog.SILVER_USERS,
        open_table_source(spark, source),
        Warehouse.for_output(spark, target),
    )


def silver_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the typed table of expenses, parsing dates, timestamps, prices and flags.

    Writes one row per bronze row, including duplicates. Prices are rounded to cents, and unparseable values
    become null. Names, items and lists are left unchanged.
    """
    return refresh_cleaned_table(
        catalog.SILVER_ENTRIES,
        open_table_source(spark, source),
        Warehouse.for_output(spark, target),
    )


def silver_activities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the typed, deduplicated activity log.

    Deduplication runs after parsing, so rows that differ only in date or timestamp format are duplicates.
    Each activity keeps the audit columns of its earliest load.
    """
    return refresh_cleaned_table(
        catalog.SILVER_ACTIVITIES,
        open_table_source(spark, source),
        Warehouse.for_output(spark, target),
    )


def denorm_wide(
    spark: SparkSession, source: str, target: str | None = None, past_gate: bool = False
) -> DataFrame:
    """Refresh the wide table that joins expenses to their activities, payers and calendar attributes.

    It feeds the gold tables on spending, debt and patterns. An expense is included if the activity log has
    a record from its payer for its latest action, or if it predates the log; exact duplicates are removed.
    An unknown payer or a date outside the calendar leaves those columns null. The table is partitioned by month.

    Raises an error if ``run_silver`` has closed the quality gate, unless ``past_gate`` is set.
    """
    wide_df = Silver(spark, source, past_gate=past_gate).derived(catalog.WIDE)
    return Warehouse.for_output(spark, target).replace(catalog.WIDE, wide_df)
