"""Helpers for building small test corpora."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\x00b \x1c c",
    "\n\nx\n\n",
    "a " * 300,
    "Ünï no\xa0break here 漢字 🙂",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(seed: int, length: int, vocab_size: int = 1_000_000) -> list[str]:
    """Generate random words, sampled with replacement. A small vocabulary makes duplicates likely."""
    rng = Random(seed)
    return [
        f"{'wWé'[word_id % 3]}{word_id}"
        for word_id in (rng.randrange(vocab_size) for _ in range(length))
    ]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each whitespace-separated name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}
