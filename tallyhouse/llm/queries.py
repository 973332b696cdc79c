"""Reports that each run one operator over a full source table with its production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.archives.conversion import convert_to_warc
from tallyhouse.llm.archives.streams import list_archives
from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard import find_near_duplicate_groups
from tallyhouse.llm.pages.extraction import NodeScorer, extract_main_text
from tallyhouse.llm.pages.training import train_extractor
from tallyhouse.llm.passages import cut_repeated_passages
from tallyhouse.llm.repetition import evaluate_repetition
from tallyhouse.llm.reply_trees import to_reply_chains
from tallyhouse.llm.sharding import assign_shards, shard_for_key
from tallyhouse.llm.token_counts import TokenCountCache
from tallyhouse.llm.vocabularies import TokenizerFile, tokenizer_path
from tallyhouse.sources.scratch import new_scratch_path

SHARD_WEIGHTS = (1.0,) * 24
CONTEXT_TOKENS = 1024
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
_ID_BYTES = 8


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def repetition_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(_read_documents(spark, source)).drop("text")


def jaccard_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's lowest document id."""
    return find_near_duplicate_groups(_read_documents(spark, source))


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard if one more shard were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = _read_documents(spark, source).select(
        "doc_id",
        (F.octet_length(content).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scale_out_shard = shard_for_key(F.col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records, SHARD_WEIGHTS, mixed_by=["doc_id"]).withColumn(
        "grown_shard", scale_out_shard
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, and the longest match per item."""
    contamination = find_contamination(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    )
    item_ids = F.sort_array(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )


def document_token_counts(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    A new cache is created if ``cache`` is not given.
    """
    tokenizer = TokenizerFile.load(spark, tokenizer_path(COUNTING_TOKENIZER))
    token_cache = TokenCountCache(
        spark, cache or new_scratch_path(spark, "token-cache"), tokenizer
    )
    return token_cache.with_counts(
        _read_documents(spark, source).withColumn(
            "n_bytes", F.octet_length(sanitize_text())
        )
    ).select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoding_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = TokenizerFile.load(spark, tokenizer_path(ENCODING_TOKENIZER))
    encoded = bpe.encode(_read_documents(spark, source), tokenizer, round_trip=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Extract the main text of each page, training a model first if no ``model`` path is given."""
    pages = read_table(spark, source, "pages")
    if model is None:
        model = new_scratch_path(spark, "extractor-model")
        train_extractor(pages, model)
    return extract_main_text(pages, NodeScorer.load(spark, model)).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report what was removed."""
    return cut_repeated_passages(_read_documents(spark, source))


def chat_texts(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with its loss mask spans."""
    return format_conversations(
        to_reply_chains(read_table(spark, source, "conversations"))
    )


def warc_conversion(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert the ARC files under ``source`` to WARC files in ``target``, and report on each."""
    return convert_to_warc(list_archives(spark, source, "*.{arc,arc.gz}"), target)


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")
