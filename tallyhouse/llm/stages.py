"""Pipeline stages that convert a raw corpus to token ids, and a runner that applies them in sequence.

A stage takes a session, the previous stage's output documents, and the directory of the input tables.
Every stage but the last preserves its input columns. Handling of nulls, ties and duplicate rows
follows the underlying operator.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.passages import drop_repeated_passages
from tallyhouse.llm.queries import ENCODING_TOKENIZER, read_table
from tallyhouse.llm.repetition import drop_repetitive
from tallyhouse.llm.vocabularies import TokenizerFile, tokenizer_path
from tallyhouse.sources.scratch import Scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_quality(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive. Duplicate rows are kept or dropped together."""
    return drop_repetitive(documents)


def keep_one_of_each_group(
    spark: SparkSession, documents: DataFrame, source: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group. Rows without words are kept."""
    return drop_near_duplicates(documents)


def keep_first_passages(
    spark: SparkSession, documents: DataFrame, source: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage, and drop documents left empty."""
    return drop_repeated_passages(documents)


def keep_uncontaminated(
    spark: SparkSession, documents: DataFrame, source: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in ``source``. Null and empty texts never match."""
    return drop_contaminated(documents, read_table(spark, source, "benchmark"))


def to_token_ids(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Replace each row's text with its token ``ids``, ``n_tokens`` and ``ids_sha256``. A null text has no ids."""
    return bpe.encode(
        documents, TokenizerFile.load(spark, tokenizer_path(ENCODING_TOKENIZER))
    ).drop("text")


def run_stages(
    spark: SparkSession, source: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply named stages to the ``documents`` table in ``source``, materializing each result as Parquet."""
    scratch = Scratch(spark, "corpus")
    documents = read_table(spark, source, "documents")
    for name, stage in stages:
        spark.sparkContext.setJobDescription(name)
        try:
            result = scratch.store(stage(spark, documents, source))
        finally:
            spark.sparkContext.setJobDescription(None)
        scratch.release(documents)
        documents = result
    return documents
