"""Cache token counts so that no text is tokenized twice by the same tokenizer.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. It is append-only, and new files become visible once their job succeeds.
"""

from collections.abc import Callable, Sized
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.columns import text_digest, sanitize_text
from tallyhouse.llm.pieces import ignores_whitespace
from tallyhouse.llm.tasks import Columns, with_arrow_columns
from tallyhouse.llm.vocabularies import TokenizerFile
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Scratch


class TokenCountCache:
    """Cached token counts for one tokenizer. Changing its file or library version starts a new partition."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._location = f"{folder.rstrip('/')}/tokenizer_digest={tokenizer.digest}"
        self._content = _normalise_text(tokenizer)
        # Both match the library's count, but bpe.count_tokens is much faster.
        count_fn = (
            bpe.count_tokens if bpe.is_supported(tokenizer) else _count_by_library
        )
        self._count = partial(count_fn, tokenizer=tokenizer)

    def counts(self) -> DataFrame:
        """Return one count per cached digest, deduplicating entries appended by concurrent jobs."""
        schema = "content_digest binary, n_tokens long"
        if not files.exists(self._spark, self._location):
            return self._spark.createDataFrame([], schema).limit(0)
        cached_df = self._spark.read.schema(schema).parquet(self._location)
        return cached_df.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def add_missing(self, documents: DataFrame) -> int:
        """Tokenize each distinct uncached text, append the counts, and return the number of cache misses."""
        texts = documents.select(
            self._content.alias("content"),
            text_digest(self._content).alias("content_digest"),
        )
        uncached_digests = (
            texts.select("content_digest")
            .distinct()
            .join(self.counts(), "content_digest", "left_anti")
        )
        with Scratch(self._spark, "token-misses") as scratch:
            # Materialize the misses so Spark knows their size. If few, it filters the scan and shuffles only those texts.
            misses, miss_count = scratch.store_and_measure(
                uncached_digests, F.count("*")
            )
            if miss_count:
                uncached_texts = texts.dropDuplicates(["content_digest"]).join(
                    misses, "content_digest", "left_semi"
                )
                new_counts = with_arrow_columns(
                    uncached_texts, self._count, "n_tokens long", F.col("content")
                )
                new_counts.select("content_digest", "n_tokens").write.parquet(
                    self._location, mode="append"
                )
        return miss_count

    def with_counts(self, documents: DataFrame) -> DataFrame:
        """Populate missing cache entries, then add ``content_digest`` and ``n_tokens`` to each row.

        The count matches the tokenizer library's for the whole text, without added special tokens,
        truncation or padding. Null text is treated as empty. Document ids are ignored, and every
        duplicate row gets its count.
        """
        self.add_missing(documents)
        keyed_df = documents.drop("n_tokens").withColumn(
            "content_digest", text_digest(self._content)
        )
        packed_df = keyed_df.select("content_digest", F.struct("*").alias("row"))
        return lookup_join(packed_df, self.counts(), "content_digest").select(
            "row.*", "n_tokens"
        )


def _normalise_text(tokenizer: TokenizerFile) -> Column:
    """Normalise the text in ways that cannot affect this tokenizer's count."""
    if ignores_whitespace(tokenizer.settings()):
        return F.trim(F.regexp_replace(sanitize_text(), r"\s+", " "))
    return sanitize_text()


@lru_cache(maxsize=1)
def _get_library_encoder(tokenizer: TokenizerFile) -> Callable[[str], Sized]:
    """Return the tokenizer library's encode function, cached per Python worker."""
    if tokenizer.library == "sentencepiece":
        return SentencePieceProcessor(model_proto=tokenizer.content.value).encode
    hf_tokenizer = Tokenizer.from_buffer(tokenizer.content.value)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return partial(hf_tokenizer.encode, add_special_tokens=False)


def _count_by_library(texts: pa.Array, tokenizer: TokenizerFile) -> Columns:
    return dict(
        n_tokens=list(map(len, map(_get_library_encoder(tokenizer), texts.to_pylist())))
    )
