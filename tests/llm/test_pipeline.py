import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.vocabularies import tokenizer_path
from tests.llm.support import random_words, with_extra_columns
from tests.support import make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts: list[tuple], benchmark_text: str) -> str:
    rows = [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts]
    with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "row kept digest"
    ).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text, passage, benchmark_text, unique_prefix, unique_suffix = (
        " ".join(random_words(seed, 80)) for seed in range(5)
    )
    texts = [
        *[(1, clean_text)] * 2,
        (2, None),
        (3, "buy now " * 50),
        (4, clean_text),
        (5, f"{clean_text} and more"),
        (6, f"{unique_prefix} {passage}"),
        (7, f"{passage} {unique_suffix}"),
        (8, benchmark_text[:300]),
        (None, " ".join(random_words(9, 30))),
    ]
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, texts, benchmark_text)
    )
    assert (
        result_df.columns
        == "doc_id lang source n_chars row kept digest ids n_tokens ids_sha256".split()
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    retained_docs = [
        texts[-1],
        (1, clean_text),
        (6, f"{unique_prefix} {passage}"),
        (7, unique_suffix),
    ]
    expected = [
        (doc_id, len(text), tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in retained_docs
    ]
    assert collect_rows(result_df, "doc_id", "n_chars", "ids") == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, tmp_path, name, stage):
    folder = write_tables(spark, tmp_path, [], "item")
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, documents_df, folder)
    assert result_df.count() == 0
    assert (
        result_df.dtypes == documents_df.dtypes
        or (name, stage) == corpus_pipeline.STAGES[-1]
    )
