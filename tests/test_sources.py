"""Tests for the file-based warehouse, scratch storage and JDBC access to an embedded Derby database."""

import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tallyhouse.catalog import (
    BRONZE_TABLES,
    BRONZE_USERS,
    BUSIEST_DAYS,
    CATEGORY_RULES,
    Table,
)
from tallyhouse.session import session_settings
from tallyhouse.sources.database import Database
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import (
    IncompleteTableError,
    Warehouse,
    conform_to_schema,
    create_empty_df,
)
from tests.support import make_df, collect_rows

BILLS = Table(
    "bills",
    dict(number="int", amount="decimal(10,2)", due="date", tags="array<string>"),
    audited=False,
)


def make_bills_df(spark, *numbers):
    rows = [
        (number, Decimal("0.665"), date(2025, 1, 1 + (number or 0) % 28), ["a", 'b"'])
        for number in numbers
    ]
    return make_df(
        spark, "number int, amount decimal(10,3), due date, tags array<string>", rows
    )


@pytest.fixture
def url(spark, tmp_path) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def database(spark, url) -> Database:
    return Database(spark, url, connections=3)


def test_conform_to_schema_matches_columns_by_name_and_rounds_decimals(spark):
    conformed_df = conform_to_schema(
        make_bills_df(spark, 1).select("amount", "number"), BILLS
    )
    assert collect_rows(conformed_df) == [(1, "0.67", None, None)]
    with pytest.raises(ValueError, match="does not declare extra"):
        conform_to_schema(
            make_bills_df(spark, 1).withColumnRenamed("due", "extra"), BILLS
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_replace_overwrites_entire_table(spark, target, file_format):
    warehouse = Warehouse(spark, target, file_format)
    warehouse.replace(BILLS, make_bills_df(spark, 1, 2))
    assert collect_rows(warehouse.replace(BILLS, make_bills_df(spark, 3))) == [
        (3, "0.67", date(2025, 1, 4), ["a", 'b"'])
    ]


def test_append_batch_is_idempotent(spark, target):
    warehouse = Warehouse(spark, target)
    for batch_id in (1, 2, 2):
        warehouse.append_batch(BILLS, make_bills_df(spark, batch_id), batch_id)
    assert collect_rows(warehouse.read(BILLS), "number") == [(1,), (2,)]


def test_append_batch_rejects_table_written_by_replace(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace(BILLS, make_bills_df(spark, 1))
    with pytest.raises(ValueError, match="cannot be appended to"):
        warehouse.append_batch(BILLS, make_bills_df(spark, 2), 0)


@pytest.mark.parametrize("remains", ["_temporary", ""], ids=["killed", "aborted"])
def test_interrupted_write_is_detected_as_incomplete_table(spark, target, remains):
    warehouse = Warehouse(spark, target)
    Path(warehouse.path(BILLS), remains).mkdir(parents=True)
    assert warehouse.exists(BILLS) and not warehouse.is_complete(BILLS)
    with pytest.raises(IncompleteTableError):
        warehouse.read(BILLS)


def test_replace_preserves_existing_rows_on_task_failure(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.replace(BILLS, make_bills_df(spark, 1))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            BILLS, spark.range(0, 1, 1, 1).selectExpr("raise_error('lost') AS number")
        )
    assert collect_rows(warehouse.read(BILLS), "number") == [(1,)]
    warehouse.replace(BILLS, create_empty_df(spark, BILLS))
    assert warehouse.read(BILLS).isEmpty()


def test_read_returns_new_rows_when_replace_fails_during_copy(
    spark, target, monkeypatch
):
    warehouse = Warehouse(spark, target)
    failing_df = spark.range(0, 1, 1, 1).selectExpr("raise_error('lost') AS number")
    warehouse.replace(BILLS, make_bills_df(spark, 1))
    original_write = warehouse._write
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        table_path = warehouse.path(BILLS)
        patch.setattr(
            warehouse,
            "_write",
            lambda table, df, path: original_write(
                table, failing_df if path == table_path else df, path
            ),
        )
        warehouse.replace(BILLS, make_bills_df(spark, 2))
    assert warehouse.is_complete(BILLS)
    assert collect_rows(warehouse.read(BILLS), "number") == [(2,)]
    warehouse.replace(BILLS, warehouse.read(BILLS).selectExpr("number + 1 AS number"))
    assert collect_rows(warehouse.read(BILLS), "number") == [(3,)]


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_tables(spark, tmp_path):
    external_df = Warehouse(spark, str(tmp_path)).replace(
        BILLS, make_bills_df(spark, 1)
    )
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            scratch = Scratch(spark, "test")
    released_df = scratch.store(external_df)
    retained_df = scratch.store(external_df)
    scratch.release(released_df, external_df)
    assert len(list(tmp_path.glob("tallyhouse/test-*/*"))) == 1
    assert retained_df.count() == external_df.count() == 1


@pytest.mark.parametrize("split_by", ["number", "due"])
def test_partitioned_jdbc_read_returns_all_rows(spark, database, split_by):
    bills_df = make_bills_df(spark, None, *range(-3, 40))
    database.replace(BILLS, make_bills_df(spark, 99))
    database.replace(BILLS, bills_df)
    result_df = database.read(BILLS, split_by)
    assert result_df.rdd.getNumPartitions() > 1
    assert collect_rows(result_df) == collect_rows(conform_to_schema(bills_df, BILLS))


def test_failed_load_preserves_existing_table_constraints_and_rows(spark, database):
    database.execute(
        "CREATE TABLE bills (tags CLOB, number INT CHECK (number > 0), amount DECIMAL(10, 2), due DATE)"
    )
    database.replace(BILLS, make_bills_df(spark, 1))
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.replace(BILLS, make_bills_df(spark, 2, -1))
    assert collect_rows(database.read(BILLS, "number"), "number", "amount") == [
        (1, "0.67")
    ]


def test_new_table_is_created_with_varchar_lengths(spark, url, database):
    database.replace(
        BRONZE_USERS, make_df(spark, "username string, admin string", [("x" * 20, "")])
    )
    query = """SELECT columnname, CAST(columndatatype AS VARCHAR(40)) AS kind FROM sys.syscolumns
        JOIN sys.systables ON referenceid = tableid WHERE tablename = 'BRONZE_USERS'"""
    column_types = dict(spark.read.format("jdbc").load(url=url, query=query).collect())
    assert [column_types[name] for name in BRONZE_USERS.columns] == [
        "VARCHAR(40)",
        "VARCHAR(5)",
        "VARCHAR(25)",
    ]


def test_load_is_retried_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_writer = database._writer
    tables_with_duplicates = []

    def simulate_task_retry(df, name):
        if name.endswith("_loading") and not tables_with_duplicates:
            tables_with_duplicates.append(name)
            df = df.union(df)
        return original_writer(df, name)

    monkeypatch.setattr(database, "_writer", simulate_task_retry)
    database.replace(BILLS, make_bills_df(spark, 1, 2))
    assert tables_with_duplicates and database.read(BILLS).count() == 2
