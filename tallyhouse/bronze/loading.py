"""Load landed documents into the bronze tables, storing every value as a string."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bronze.landing import LandingZone
from tallyhouse.catalog import BRONZE_ACTIVITIES, BRONZE_ENTRIES, BRONZE_USERS, Table
from tallyhouse.functions.documents import as_plain_text, field_text, with_json_fields
from tallyhouse.sources.exports import read_exported_documents
from tallyhouse.sources.warehouse import Warehouse


class EmptyCollectionError(ValueError):
    """Raised when an exported collection is empty, to stop a full refresh from truncating its table."""


@dataclass(frozen=True, eq=False)
class Collection:
    """Mapping from a source collection to its bronze table."""

    name: str
    table: Table
    # Column name -> source field, for fields renamed to avoid colliding with the audit columns.
    renamed_fields: Mapping[str, str]
    user_column: str = "username"

    @property
    def fields(self) -> list[str]:
        """Source field names, in table column order."""
        return [
            self.renamed_fields.get(column, column) for column in self.table.columns
        ]

    def as_rows(self, fields_df: DataFrame) -> DataFrame:
        """Map the output of :func:`extract_text_fields` to the table's columns, ignoring undeclared fields."""
        return fields_df.select(*self.fields).toDF(*self.table.columns)


def extract_text_fields(documents_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Extract ``fields`` into string columns, then drop the JSON body and the intermediate parsing columns."""
    raw_fields_df = documents_df.withColumns(
        {field: field_text(field) for field in fields}
    )
    text_fields_df = raw_fields_df.withColumns(
        {field: as_plain_text(F.col(field)) for field in fields}
    )
    return text_fields_df.drop("body", "field_names", "field_texts")


USERS = Collection("users", BRONZE_USERS, {"user_created_at": "created_at"})
ENTRIES = Collection(
    "entries",
    BRONZE_ENTRIES,
    {"entry_created_at": "created_at", "entry_created_by": "created_by"},
    "paid_by",
)
ACTIVITIES = Collection(
    "activities", BRONZE_ACTIVITIES, {"activity_created_at": "created_at"}
)
LOADED_COLLECTIONS = (USERS, ENTRIES, ACTIVITIES)


def land_collections(
    source: str, warehouse: Warehouse, collections: Sequence[Collection]
) -> None:
    """Land ``collections`` from the export in ``source``, raising :class:`EmptyCollectionError` if any is empty."""
    landing = LandingZone(warehouse)
    names = [collection.name for collection in collections]
    landing.replace(names, read_exported_documents(warehouse.spark, source))
    if empty := [name for name in names if landing.read(name).isEmpty()]:
        raise EmptyCollectionError(
            f"No {' and no '.join(empty)} have landed; the bronze tables are left as they were."
        )


def load_bronze_table(warehouse: Warehouse, collection: Collection) -> DataFrame:
    """Overwrite a bronze table with the documents landed by :func:`land_collections`."""
    documents_df = with_json_fields(LandingZone(warehouse).read(collection.name))
    return warehouse.replace(
        collection.table,
        collection.as_rows(extract_text_fields(documents_df, collection.fields)),
    )


def _land_and_load(
    spark: SparkSession, source: str, target: str | None, collection: Collection
) -> DataFrame:
    warehouse = Warehouse.for_output(spark, target)
    land_collections(source, warehouse, [collection])
    return load_bronze_table(warehouse, collection)


def load_bronze_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Land the user documents and refresh ``bronze_users`` from them.

    Each document becomes one row of strings, and duplicates are kept. An export with no users raises an
    error and leaves the existing table unchanged, so a failed export cannot truncate it.
    """
    return _land_and_load(spark, source, target, USERS)


def load_bronze_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Land the expense documents and refresh ``bronze_entries`` from them, formatting arrays as ``[a, b]``.

    Each document becomes one row of strings. Numbers keep their source formatting, while missing, false, zero
    and empty values become ``''``. An export with no expenses raises an error and leaves the existing table
    unchanged.
    """
    return _land_and_load(spark, source, target, ENTRIES)


def load_bronze_activities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Land the activity documents and refresh ``bronze_activities`` from them.

    Each document becomes one row of strings; deduplication happens in the silver layer. An export with no
    activities raises an error and leaves the existing table unchanged.
    """
    return _land_and_load(spark, source, target, ACTIVITIES)
