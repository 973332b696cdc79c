import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.queries import shard_manifest
from tallyhouse.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.support import collect_by_id, make_corpus, documents, with_extra_columns
from tests.support import collect_rows


def expected_shard(key: int, weights: list[float]) -> int:
    def compute_rendezvous_score(shard: int) -> float:
        hash_bits = (
            xxh64_intdigest(
                shard.to_bytes(4, "little"), xxh64_intdigest(str(key).encode(), 42)
            )
            >> 12
        )
        return weights[shard] / -math.log((hash_bits + 0.5) / 2**52)

    return max(range(len(weights)), key=compute_rendezvous_score)


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(-10_000, 10_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(keys):
    assignments = collect_rows(assign_shards(keys, [1, 0, 3, 4]), "shard", "slot")
    assert Counter(shard for shard, _ in assignments) == pytest.approx(
        {0: 2500, 2: 7500, 3: 10_000}, rel=0.05
    )
    assert_contiguous_slots(assignments)


def test_adding_shard_moves_only_its_share_of_records(keys):
    moved_rows = collect_rows(find_moved_records(keys, [1] * 24, [1] * 25), "new_shard")
    assert set(moved_rows) == {(24,)}
    assert len(moved_rows) == pytest.approx(20_000 / 25, rel=0.1)


def test_removing_shard_reassigns_only_its_records(keys):
    assert set(
        collect_rows(find_moved_records(keys, [1, 2, 3], [1, 0, 3]), "old_shard")
    ) == {(1,)}


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark, as_if_large):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, None),
        (None, ""),
        (2, "x" * 2_000_000),
    ]
    input_df = with_extra_columns(
        documents(spark, rows), "shard slot mix tie record _block"
    )
    sharded_df = assign_shards(input_df, [1, 1])
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "mix",
        "tie",
        "record",
        "_block",
        "shard",
        "slot",
    ]
    assert_contiguous_slots(collect_rows(sharded_df, "shard", "slot"))
    assert len(set(collect_rows(sharded_df, "doc_id", "shard"))) == 3
    assert collect_rows(sharded_df) == collect_rows(
        assign_shards(input_df.repartition(5), [1, 1])
    )


def test_handles_empty_table_and_rejects_invalid_weights(spark):
    assert assign_shards(make_corpus(spark, []), [1]).count() == 0
    for weights in ([], [0], [1, -1]):
        with pytest.raises(ValueError):
            shard_for_key(make_corpus(spark, [])["doc_id"], weights)


def test_writes_records_to_expected_shards(spark, target):
    write_shards(make_corpus(spark, "abcdefgh"), target, [1, 2])
    expected = [
        (key, text, expected_shard(key, [1, 2])) for key, text in enumerate("abcdefgh")
    ]
    assert collect_rows(spark.read.parquet(target)) == expected


def test_sample_matches_brute_force(spark, sample):
    manifest = collect_by_id(shard_manifest(spark, sample))
    sample_docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    assert_contiguous_slots([(row["shard"], row["slot"]) for row in manifest.values()])
    for document in sample_docs:
        key, content = document["doc_id"], document["text"].encode()
        expected = (
            len(content) + 8,
            zlib.crc32(content),
            expected_shard(key, [1] * 24),
            expected_shard(key, [1] * 25),
        )
        assert (
            tuple(
                manifest[key][name]
                for name in ("size", "text_crc32", "shard", "grown_shard")
            )
            == expected
        )
