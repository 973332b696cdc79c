"""Read documents exported from the app's document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import SOURCE_DOCS
from tallyhouse.functions.documents import elements
from tallyhouse.sources.warehouse import Warehouse


def read_exported_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read each document's ``collection`` and ``body`` from the ``source_docs`` table in ``source``.

    If the table is missing, fall back to files containing one JSON array each, named like ``users.json``
    or ``entries.2.json``. Each file is read by a single task, so split large collections across many files.
    """
    warehouse = Warehouse(spark, source)
    if warehouse.exists(SOURCE_DOCS):
        return warehouse.read(SOURCE_DOCS).select("collection", "body")
    file_name = F.col("_metadata.file_name")
    bodies = elements(F.col("value"))
    # The number of documents lost in a malformed file is unknown, so fail instead of recording a reject.
    malformed_file_error = F.raise_error(
        F.concat(file_name, F.lit(" is not a whole JSON array."))
    )
    validated_bodies = F.coalesce(bodies, malformed_file_error)
    return spark.read.text(f"{warehouse.root}/*.json", wholetext=True).select(
        F.substring_index(file_name, ".", 1).alias("collection"),
        F.explode(validated_bodies).alias("body"),
    )
