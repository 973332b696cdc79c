"""Parse bronze string columns into typed columns. Unparseable values become null and their rows are kept."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import (
    AUDIT_COLUMNS,
    BRONZE_ACTIVITIES,
    BRONZE_ENTRIES,
    BRONZE_USERS,
    Table,
)
from tallyhouse.functions import parsing


def _parse_admin(text: Column) -> Column:
    return F.when(text == "", False).otherwise(parsing.parse_flag(text))


def _parse_owed_all(text: Column) -> Column:
    return F.when(text.isNull(), False).otherwise(parsing.parse_flag(text))


# Parser for each bronze column that is converted to a non-string type.
PARSERS = {
    BRONZE_USERS: dict(admin=_parse_admin, user_created_at=parsing.parse_signup_time),
    BRONZE_ENTRIES: dict(
        date=parsing.parse_day,
        entry_created_at=parsing.parse_stamp,
        updated_at=parsing.parse_edit_time,
        price=parsing.parse_price,
        owed_all=_parse_owed_all,
    ),
    BRONZE_ACTIVITIES: dict(
        date=parsing.parse_day, activity_created_at=parsing.parse_stamp
    ),
}


@lru_cache(maxsize=len(PARSERS))
def _typed_columns(_context: SparkContext, table: Table) -> dict[str, Column]:
    # Cached per SparkContext: nearly every job needs these, and building them takes hundreds of JVM calls.
    return {name: parse(F.col(name)) for name, parse in PARSERS[table].items()}


def _parse_columns(rows: DataFrame, table: Table) -> DataFrame:
    return rows.withColumns(_typed_columns(rows.sparkSession.sparkContext, table))


def clean_users(bronze_users: DataFrame) -> DataFrame:
    """Parse sign-ups, keeping duplicates. A blank ``admin`` becomes false, and a null stays null."""
    return _parse_columns(bronze_users, BRONZE_USERS)


def clean_entries(bronze_entries: DataFrame) -> DataFrame:
    """Parse expenses, keeping duplicates. A null ``owed_all`` becomes false, and a blank becomes null."""
    return _parse_columns(bronze_entries, BRONZE_ENTRIES).withColumnRenamed(
        "updated_at", "entry_updated_at"
    )


def parse_activities(bronze_activities: DataFrame) -> DataFrame:
    """Parse activities, keeping duplicates."""
    return _parse_columns(bronze_activities, BRONZE_ACTIVITIES)


def clean_activities(bronze_activities: DataFrame) -> DataFrame:
    """Parse and deduplicate activities."""
    return count_copies(
        parse_activities(bronze_activities), "activity_created_at"
    ).drop("copies")


def count_copies(rows: DataFrame, time: str) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and keeping the earliest load's audit columns, if present.

    Finding the earliest load requires a sort, which is fastest with the high-cardinality ``time`` column first.
    """
    data_columns = [name for name in rows.columns if name not in AUDIT_COLUMNS]
    grouped = rows.groupBy(*dict.fromkeys([time, *data_columns]))
    row_count = F.count("*").alias("copies")
    if data_columns == rows.columns:
        return grouped.agg(row_count).select(*data_columns, "copies")
    first_load = F.min(F.struct(*AUDIT_COLUMNS)).alias("first_load")
    return grouped.agg(row_count, first_load).select(
        *data_columns, "first_load.*", "copies"
    )
