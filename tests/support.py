"""Helpers for building small input tables and comparing results with reference SQL."""

import json
import math
import uuid
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.catalog import Table
from tallyhouse.definitions import load_sql_definition
from tallyhouse.sources.warehouse import Warehouse

AUDIT_VALUES = dict(created_at=datetime(2025, 12, 1), created_by="loader")
# Force tiny tables to use the same query plans as large ones: multiple tasks and no automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class InputFolder(str):
    """Path to a directory of input tables."""

    def add(self, table: Table, records: Iterable[Mapping]) -> Path:
        """Append records to a table as a new Parquet file and return its path. Missing non-audit columns are null."""
        table_dir = Path(self, f"{table.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        arrow_table = pa.Table.from_pylist(
            [{**AUDIT_VALUES, **record} for record in records], schema
        )
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_incoming")
        return (table_dir / "_incoming").rename(
            table_dir / f"{uuid.uuid4().hex}.parquet"
        )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_user(username, **overrides) -> dict:
    return (
        dict(username=username, admin="", user_created_at="1/6/24 9:00 AM") | overrides
    )


def make_entry(
    paid_by="ann",
    items="rice",
    price="90",
    owed_by="[ann, bob]",
    date="4/10/24",
    **overrides,
) -> dict:
    """Build a bronze expense record created at 3:05 PM on ``date``. The defaults pass all data quality rules."""
    fields = dict(paid_by=paid_by, items=items, price=price, owed_by=owed_by, date=date)
    empty_fields = dict.fromkeys(
        ("notes", "owed_all", "previous_versions", "updated_at"), ""
    )
    return (
        fields
        | empty_fields
        | dict(entry_created_at=f"3:05 PM - {date}", entry_created_by=paid_by)
        | overrides
    )


def make_activity(
    username="ann", text="opened the app", date="4/10/24", time="3:05 PM", **overrides
) -> dict:
    return (
        dict(
            username=username,
            activity=text,
            date=date,
            activity_created_at=f"{time} - {date}",
        )
        | overrides
    )


def creation_of(expense: Mapping) -> dict:
    """Build the activity record that logs the creation of an expense from :func:`make_entry`."""
    time, date = expense["entry_created_at"].split(" - ")
    return make_activity(
        expense["paid_by"], f"created entry for {expense['items']}", date, time
    )


def documents(
    collection: str, *bodies: Mapping | str | None, first_id: int = 1
) -> list[dict]:
    return [
        dict(
            doc_id=doc_id,
            collection=collection,
            body=json.dumps(body) if isinstance(body, Mapping) else body,
        )
        for doc_id, body in enumerate(bodies, first_id)
    ]


def make_change(change_id: int, entry_id: int, op: str = "update", **overrides) -> dict:
    """Build a change event whose event time and arrival time are both day ``change_id`` of January 2025."""
    doc = (
        dict(
            date="1/1/25",
            items="rice",
            paid_by="ann",
            price="90",
            owed_by=["ann", "bob"],
        )
        | overrides
    )
    timestamps = dict.fromkeys(
        ("changed_at", "received_at"), datetime(2025, 1, change_id)
    )
    return dict(
        change_id=change_id,
        entry_id=entry_id,
        op=op,
        doc=None if op == "delete" else doc,
        **timestamps,
    )


def list_data_files(folder: str, table: Table, partition: str = "") -> set[Path]:
    """Return the data files of a table or partition. Every write generates new file names."""
    return set(Path(folder, f"{table.name}.parquet", partition).rglob("part-*"))


def failing_write(table: Table, method: str = "replace") -> AbstractContextManager:
    """Return a context manager that makes a ``Warehouse`` write method fail for ``table``, simulating an interrupted job."""
    original_write = getattr(Warehouse, method)

    def write_or_fail(warehouse: Warehouse, target_table: Table, *args):
        if target_table.name == table.name:
            raise OSError(f"Stopped before {table.name} was written.")
        return original_write(warehouse, target_table, *args)

    return patch.object(Warehouse, method, write_or_fail)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, converting decimals to strings."""
    rows = df.select(*columns or df.columns).collect()
    return sort_rows(
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last because they may differ by rounding error."""

    def sort_key(row: tuple) -> list[tuple]:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in values
        ]

    return sorted(rows, key=sort_key)


def run_reference_sql(name: str, folder: str | Path) -> pa.Table:
    return run_sql(load_sql_definition(name), folder)


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, name: str, folder: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of the named reference SQL query."""
    assert_tables_equal(df.toArrow(), run_reference_sql(name, folder), name)


def assert_tables_equal(actual: pa.Table, expected: pa.Table, name: str) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_sorted_tuples(actual)
    expected_rows = _to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{name}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
