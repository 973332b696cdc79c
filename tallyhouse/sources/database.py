"""Parallel JDBC reads and writes of catalog tables in a relational database."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import DECLARED_WIDTHS, DEFAULT_WIDTH, TIMESTAMP_NTZ, Table
from tallyhouse.sources.warehouse import conform_to_schema

logger = logging.getLogger(__name__)

DEFAULT_CONNECTIONS = 8
MAX_LOAD_ATTEMPTS = 3
ROWS_PER_REQUEST = 10_000
# Prefix of the Spark config keys for the database: url, schema, connections, and any JDBC option.
SETTINGS_PREFIX = "spark.tallyhouse.jdbc."
# String columns wider than this use the database's large text type.
MAX_VARCHAR_LENGTH = 4000


class Database:
    """A database at a JDBC ``url``, with up to ``connections`` tasks reading or writing a table.

    ``options``, such as ``user`` and ``password``, are passed through to Spark's JDBC source.
    Arrays are stored as JSON strings for portability. Column names use ANSI SQL quoting.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str | None = None,
        connections: int = DEFAULT_CONNECTIONS,
    ):
        self.url = url
        self._spark = spark
        self._options = {
            "url": url,
            "batchsize": str(ROWS_PER_REQUEST),
            "fetchsize": str(ROWS_PER_REQUEST),
        }
        # Disable predicate pushdown because database comparisons may ignore case or trailing spaces.
        self._options.update({"pushDownPredicate": "false", **(options or {})})
        self._schema = schema
        self._connections = connections

    @classmethod
    def configured(
        cls, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ) -> Self:
        """Create an instance for ``url`` from the session's JDBC settings, overridden by ``options``."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX) and key != f"{SETTINGS_PREFIX}url"
        } | dict(options or {})
        schema = settings.pop("schema", None)
        connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
        return cls(spark, url, settings, schema, connections)

    def exists(self, table: Table) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema = (
                normalize_case(self._schema) if self._schema else connection.getSchema()
            )
            return metadata.getTables(
                None, schema, normalize_case(table.name), None
            ).next()

    def is_complete(self, table: Table) -> bool:
        """Return whether the table exists. Writes are transactional, so an existing table is complete."""
        return self.exists(table)

    def read(
        self, table: Table, partition_column: str | None = None, audit: bool = False
    ) -> DataFrame:
        """Read the table, including its audit columns if ``audit`` is set.

        Each connection reads a range of ``partition_column``, which defaults to the first numeric or date column.
        If there is none, the read is partitioned by the total length of each row's string columns.
        """
        range_columns = (
            name
            for name, dtype in table.columns.items()
            if dtype.startswith(("date", "int", "bigint", "decimal"))
        )
        partition_column = partition_column or next(range_columns, None)
        df = (
            self._in_ranges(table, partition_column)
            if partition_column
            else self._by_lengths(table)
        )
        return df.select(
            *(
                (
                    F.from_json(name, dtype)
                    if dtype.startswith("array")
                    else F.col(name).cast(dtype)
                ).alias(name)
                for name, dtype in (
                    table.stored_columns if audit else table.columns
                ).items()
            )
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's rows in one transaction, keeping its columns, indexes and grants.

        Tasks write to a staging table, so readers never see an empty or partially loaded target and a failed
        load leaves the old rows intact. A missing table is created with the declared types and VARCHAR lengths,
        widened to twice the longest value. ``df`` is evaluated more than once, so it should be materialized.
        """
        json_columns = {
            name: F.to_json(name)
            for name, dtype in table.columns.items()
            if dtype.startswith("array")
        }
        df = conform_to_schema(df, table).withColumns(json_columns)
        target_table = self._name(table)
        staging_table = f"{self._name(table)}_loading"
        if not self.exists(table):
            self._writer(df.limit(0), target_table).save(
                mode="ignore", **_varchar_type_options(table, df)
            )
        db_columns = self._spellings(table)
        if missing_columns := sorted(set(df.columns) - db_columns.keys()):
            raise ValueError(
                f"The database's {target_table} has no column {', '.join(missing_columns)}"
            )
        self._load(df, staging_table)
        insert_columns = ", ".join(f'"{db_columns[column]}"' for column in df.columns)
        select_columns = ", ".join(f'"{column}"' for column in df.columns)
        self.execute(
            f"DELETE FROM {target_table}",
            f"INSERT INTO {target_table} ({insert_columns}) SELECT {select_columns} FROM {staging_table}",
            f"DROP TABLE {staging_table}",
        )
        logger.info("Published %s", target_table)

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _connect(self):
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _in_ranges(self, table: Table, partition_column: str) -> DataFrame:
        reader = self._table_reader(table)
        db_column = self._spellings(table)[partition_column]
        bounds_query = f'(SELECT MIN("{db_column}") AS lowest, MAX("{db_column}") AS highest FROM {self._name(table)}) b'
        lower_bound, upper_bound = self._reader(bounds_query).load().first()
        if lower_bound is None:
            return reader.load()
        if table.columns[partition_column] != "date":
            lower_bound = int(lower_bound)
            upper_bound = int(upper_bound)
        partition_options = dict(
            partitionColumn=db_column, lowerBound=lower_bound, upperBound=upper_bound
        )
        return reader.load(**partition_options, numPartitions=self._connections)

    def _by_lengths(self, table: Table) -> DataFrame:
        db_columns = self._spellings(table)
        string_columns = (
            db_columns[name]
            for name, dtype in table.columns.items()
            if dtype == "string"
        )
        total_length = " + ".join(
            ["0", *(f'COALESCE(LENGTH("{column}"), 0)' for column in string_columns)]
        )
        predicates = [
            f"MOD({total_length}, {self._connections}) = {index}"
            for index in range(self._connections)
        ]
        return self._table_reader(table).jdbc(
            self.url, self._name(table), predicates=predicates
        )

    def _table_reader(self, table: Table) -> DataFrameReader:
        # Read wall-clock times as TIMESTAMP_NTZ so that the session time zone does not shift them.
        ntz_schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in table.columns.items()
            if dtype == TIMESTAMP_NTZ
        )
        return self._reader(self._name(table)).option("customSchema", ntz_schema)

    def _load(self, df: DataFrame, table_name: str) -> None:
        # Tasks commit independently, so retrying one that failed just after its commit inserts duplicates.
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._writer(df, table_name).save(mode="overwrite")
            if (
                self._reader(f"(SELECT COUNT(*) AS loaded FROM {table_name}) c")
                .load()
                .first()[0]
                == expected_count
            ):
                return
            logger.warning(
                "%s does not hold the %d rows that were loaded into it",
                table_name,
                expected_count,
            )
        raise RuntimeError(
            f"{table_name} did not hold the expected {expected_count} rows after {MAX_LOAD_ATTEMPTS} attempts."
        )

    def _spellings(self, table: Table) -> dict[str, str]:
        """Map lowercase column names to their database names, since some databases uppercase identifiers."""
        return {
            column.lower(): column
            for column in self._reader(self._name(table)).load().columns
        }

    def _name(self, table: Table) -> str:
        return f"{self._schema}.{table.name}" if self._schema else table.name

    def _reader(self, relation: str) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            **self._options, dbtable=relation
        )

    def _writer(self, df: DataFrame, table_name: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            **self._options, dbtable=table_name, numPartitions=self._connections
        )


def _varchar_type_options(table: Table, df: DataFrame) -> dict[str, str]:
    """Build the option that creates string columns as VARCHAR. They default to LOBs, which cannot be indexed."""
    string_columns = [
        name for name, dtype in table.stored_columns.items() if dtype == "string"
    ]
    max_lengths = (
        df.agg(
            F.array(*(F.max(F.octet_length(name)) for name in string_columns))
        ).first()[0]
        if string_columns
        else []
    )
    required_widths = {
        name: 2 * (length or 0) for name, length in zip(string_columns, max_lengths)
    }
    widths = {
        name: max(DECLARED_WIDTHS.get(name, DEFAULT_WIDTH), required_widths[name])
        for name in string_columns
    }
    column_types = ", ".join(
        f"`{name}` VARCHAR({width})"
        for name, width in widths.items()
        if width <= MAX_VARCHAR_LENGTH
    )
    return {"createTableColumnTypes": column_types} if column_types else {}


@contextmanager
def in_memory_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database and drop it on exit. Tasks can only access it in local mode."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        yield Database(spark, f"{url};create=true", connections=4)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true").execute()
