"""Resolve a batch job's table source to a warehouse directory or a database."""

from pyspark.sql import SparkSession

from tallyhouse.sources.database import Database
from tallyhouse.sources.warehouse import Warehouse

TableSource = Warehouse | Database


def open_table_source(spark: SparkSession, source: str) -> TableSource:
    """Return a ``Database`` with the session's JDBC settings for a JDBC URL, or a ``Warehouse`` for a path."""
    return (
        Database.configured(spark, source)
        if str(source).startswith("jdbc:")
        else Warehouse(spark, source)
    )
