"""Load exported documents into the bronze tables as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bronze.loading import LOADED_COLLECTIONS, extract_text_fields
from tallyhouse.catalog import REJECTED_DOCS, SOURCE_DOCS
from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.documents import with_json_fields
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.reshape import create_literal_df, union_by_name
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob


def route_documents(documents: DataFrame, batch_id: int, bronze: Warehouse) -> None:
    """Append a batch of documents to their bronze tables, and the ids of malformed ones to ``rejected_docs``.

    The batch is read and parsed once. Only declared fields are kept, so ``_id`` and ``password`` are never
    written. The bodies of malformed documents are also dropped, since they may contain those fields.
    """
    collection_names = [collection.name for collection in LOADED_COLLECTIONS]
    fields = sorted(
        {field for collection in LOADED_COLLECTIONS for field in collection.fields}
    )
    parsed_df = with_json_fields(
        documents.filter(F.col("collection").isin(collection_names)), keep_broken=True
    )
    with Scratch(bronze.spark, "ingest") as scratch:
        extracted_df = scratch.store(
            extract_text_fields(
                parsed_df.withColumn("is_whole", F.col("field_names").isNotNull()),
                fields,
            )
        )
        outputs = {
            collection.table: collection.as_rows(
                extracted_df.filter("is_whole").filter(
                    F.col("collection") == collection.name
                )
            )
            for collection in LOADED_COLLECTIONS
        }
        outputs[REJECTED_DOCS] = extracted_df.filter("NOT is_whole").select(
            *REJECTED_DOCS.columns
        )
        run_concurrently(
            bronze.spark,
            lambda table: bronze.append_batch(table, outputs[table], batch_id),
            outputs,
        )


def get_ingest_status(bronze: Warehouse) -> DataFrame:
    """Return cumulative counts per collection: loaded documents, their distinct users, and rejected documents."""
    loaded_dfs = (
        bronze.read_or_empty(collection.table).select(
            F.lit(collection.name).alias("collection"),
            F.col(collection.user_column).alias("username"),
        )
        for collection in LOADED_COLLECTIONS
    )
    collections_df = create_literal_df(
        bronze.spark,
        (dict(collection=collection.name) for collection in LOADED_COLLECTIONS),
    )
    return (
        union_by_name(
            [*loaded_dfs, bronze.read_or_empty(REJECTED_DOCS), collections_df]
        )
        .groupBy("collection")
        .agg(
            F.count("username").alias("loaded"),
            F.count("doc_id").alias("rejected"),
            F.count_distinct(F.when(is_non_empty("username"), F.col("username"))).alias(
                "distinct_users"
            ),
        )
    )


def stream_bronze_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Route incoming documents to their bronze tables, reject malformed ones, and report ingestion status.

    Fields are extracted as strings, as in the batch loads, and documents are appended exactly once. For a
    malformed document, only the id is stored, in ``rejected_docs``. Returns cumulative counts per collection:
    loaded documents, their distinct users, and rejected documents.
    """
    job = StreamJob(spark, "bronze_ingest", source, target, schedule)
    job.for_each_batch(
        job.read(SOURCE_DOCS),
        lambda documents, batch_id: route_documents(documents, batch_id, job.target),
    )
    return get_ingest_status(job.target)
