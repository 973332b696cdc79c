import hashlib
import json
import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.queries import document_token_counts, encoding_digests
from tallyhouse.llm.token_counts import TokenCountCache
from tallyhouse.llm.vocabularies import TokenizerFile, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    documents,
    random_words,
    with_extra_columns,
)
from tests.support import make_df, collect_rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\f\x00\x1c\x85\xa0 ᠎  ​　﻿̸́",
    *(
        "  ",
        " ",
        " ",
        " ",
        "'s",
        "'LL",
        "the",
        "The",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "é",
        "é",
        "à",
        "Å",
        "Å",
    ),
    *("漢字", "한", "🙂", "٣", "42", "×", "<", "...", "!?", "aaaaaaa", "-" * 70),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
]


def make_tokenizer_edge_cases() -> list[str | None]:
    rng = Random(8)
    mixed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(1500)
    ]
    long_word = "".join(rng.choices("etaoinsr", k=100_000))
    return [
        *EDGE_CASE_TEXTS,
        long_word[:3000],
        *mixed_texts,
        long_word,
        "ab" * 100_000,
        " ".join(random_words(1, 200_000, 5000)),
    ]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name == PIECES:
        return SentencePieceProcessor(model_file=str(tokenizer_path(name))).encode(
            texts
        )
    return [
        encoding.ids
        for encoding in library(name).encode_batch(texts, add_special_tokens=False)
    ]


def load(spark, name: str) -> TokenizerFile:
    return TokenizerFile.load(spark, tokenizer_path(name))


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encoding_and_decoding_match_reference_tokenizer(spark, name):
    texts = make_tokenizer_edge_cases()
    expected_ids = reference_token_ids(name, texts)
    expected_texts = library(name).decode_batch(expected_ids, skip_special_tokens=False)
    rows = collect_by_id(
        bpe.encode(make_corpus(spark, texts), load(spark, name), round_trip=True)
    )
    for doc_id, ids in enumerate(expected_ids):
        assert [rows[doc_id][column] for column in ("ids", "n_tokens", "decoded")] == [
            ids,
            len(ids),
            expected_texts[doc_id],
        ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_decodes_arbitrary_token_ids(spark, name):
    rng = Random(2)
    sequences = [
        rng.choices(range(51_000), k=12) + rng.choices(range(256), k=6)
        for _ in range(200)
    ]
    input_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([*sequences, None, [], [None, -1, *sequences[0]]]),
    )
    expected = library(name).decode_batch(
        [*sequences, [], [], sequences[0]], skip_special_tokens=False
    )
    assert collect_rows(
        bpe.decode(input_df, load(spark, name)), "doc_id", "decoded"
    ) == list(enumerate(expected))


def test_splits_words_only_at_boundaries_no_token_can_span(spark):
    model = load(spark, WORDS).settings()["model"]
    assert [
        any(pair in token for token in model["vocab"]) for pair in ("b{", "{}", "}c")
    ] == [False, True, False]
    boundaries = MergeTable(model).boundaries(
        np.frombuffer(b"helloab{}cd", np.uint8), np.array([0, 5, 11])
    )
    assert boundaries.tolist() == [0, 5, 7, 9, 11]


def test_encoding_supports_shuffled_merges_and_prefix_space(spark, tmp_path):
    settings = load(spark, BYTES).settings()
    Random(1).shuffle(settings["model"]["merges"])
    settings["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(settings))
    texts = [
        *make_tokenizer_edge_cases()[:300],
        "abababababab thethethethe ........... aaaaaaaaaaaaa",
    ]
    encoded_df = bpe.encode(make_corpus(spark, texts), TokenizerFile.load(spark, path))
    assert collect_rows(encoded_df, "doc_id", "ids") == list(
        enumerate(reference_token_ids(str(path), texts))
    )


def test_encoding_handles_edge_case_tables_and_rejects_unsupported_tokenizer(spark):
    input_df = with_extra_columns(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), "ids n_tokens row"
    )
    encoded_df = bpe.encode(input_df, load(spark, WORDS))
    assert collect_rows(encoded_df, "doc_id", "n_tokens", "row") == [
        (None, 0, "row"),
        (1, 1, "row"),
        (1, 1, "row"),
    ]
    assert bpe.encode(make_corpus(spark, []), load(spark, WORDS)).count() == 0
    with pytest.raises(ValueError, match="BPE"):
        bpe.encode(input_df, load(spark, PIECES))


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_token_counts_match_reference_tokenizer(spark, target, name):
    texts = make_tokenizer_edge_cases()
    counts_df = TokenCountCache(spark, target, load(spark, name)).with_counts(
        make_corpus(spark, texts)
    )
    assert collect_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, reference_token_ids(name, texts)))
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, target, as_if_large
):
    cache = TokenCountCache(spark, target, load(spark, BYTES))
    assert cache.add_missing(make_corpus(spark, ["a b", "a b", "a  b", None, ""])) == 3
    files_before = set(Path(target).rglob("part-*"))
    assert cache.add_missing(make_corpus(spark, ["a b", ""])) == 0
    assert set(Path(target).rglob("part-*")) == files_before
    assert cache.add_missing(make_corpus(spark, ["a b", "new", "new"])) == 1
    assert set(Path(target).rglob("part-*")) > files_before
    assert spark.read.parquet(target).count() == 4
    # Counts are cached per tokenizer. This one normalizes whitespace, so both texts share one cache entry.
    assert (
        TokenCountCache(spark, target, load(spark, WORDS)).add_missing(
            make_corpus(spark, ["a b", " a\n\nb"])
        )
        == 1
    )


def test_uses_cached_counts_despite_duplicate_cache_entries(spark, target):
    tokenizer = load(spark, BYTES)
    cached_rows = [(hashlib.sha256(b"a b").digest()[:16], 999)] * 2
    partition_path = f"{target}/tokenizer_digest={tokenizer.digest}"
    make_df(spark, "content_digest binary, n_tokens long", cached_rows).write.parquet(
        partition_path
    )
    input_df = with_extra_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]),
        "n_tokens content content_digest row",
    )
    counts_df = TokenCountCache(spark, target, tokenizer).with_counts(input_df)
    assert collect_rows(counts_df, "doc_id", "n_tokens", "row") == [
        (None, 1, "row"),
        (1, 999, "row"),
        (1, 999, "row"),
    ]


def test_token_counting_handles_empty_table(spark, target):
    assert (
        TokenCountCache(spark, target, load(spark, BYTES))
        .with_counts(make_corpus(spark, []))
        .count()
        == 0
    )


def test_sample_matches_reference_tokenizer(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pydict()
    doc_ids, texts = table["doc_id"], table["text"]
    counts = map(len, reference_token_ids(BYTES, texts))
    expected_sizes = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert collect_rows(document_token_counts(spark, sample)) == expected_sizes

    token_ids = reference_token_ids(WORDS, texts)
    id_digests = (
        hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        for ids in token_ids
    )
    decoded_digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in library(WORDS).decode_batch(token_ids, False)
    )
    assert collect_rows(encoding_digests(spark, sample)) == list(
        zip(doc_ids, map(len, token_ids), id_digests, decoded_digests)
    )
