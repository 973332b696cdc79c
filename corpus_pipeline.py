"""Prepare a training corpus: quality filtering, deduplication, decontamination and tokenization."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages

STAGES = [
    ("quality_rules", stages.keep_quality),
    ("ngram_jaccard_join", stages.keep_one_of_each_group),
    ("suffix_array_dedup", stages.keep_first_passages),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("bpe_encoding", stages.to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token IDs of the retained text."""
    return stages.run_stages(spark, sf_dir, STAGES)
