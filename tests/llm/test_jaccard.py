from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.llm.queries import jaccard_groups
from tallyhouse.llm.shingles import SimilarityConfig
from tallyhouse.llm.signature_trees import (
    build_tree,
    merge_connected_labels,
    similar_leaves,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    documents,
    random_words,
    with_extra_columns,
    split_words,
)
from tests.support import assert_matches_reference_sql, collect_rows


def make_shingles(text: str | None, length: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    } - {()}


def brute_force_similar_pairs(sets: list[set], percent: int = 80) -> list[tuple]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, n_shared)
        for a, b, n_shared in pairs
        if n_shared and 100 * n_shared >= percent * len(sets[a] | sets[b])
    ]


def connected_components(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst, _ in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str]:
    """Generate chains and clusters of edits near the similarity threshold, texts sharing only a passage, and edge cases."""
    rng, texts = Random(5), []
    for cluster_id in range(25):
        variants = [random_words(cluster_id, rng.choice([8, 14, 30, 60, 120]))]
        for _ in range(rng.choice([1, 3, 8, 40])):
            edited = list(rng.choice(variants))
            offset = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[offset : offset + rng.randint(0, 3)] = random_words(
                rng.random(), rng.randint(0, 4), 50
            )
            variants.append(edited)
        texts += variants
    texts += [
        random_words(99, 80) + random_words(100 + i, 6 + i % 12) for i in range(40)
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    texts += ["ONE", "É", "é", "a b c d", "a  b\nc D", "a b c d e"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, cell_sets", [(SimilarityConfig(), 3), (SimilarityConfig(2, 93), 128)]
)
def test_groups_match_brute_force(spark, as_if_large, similarity, cell_sets):
    texts = make_near_duplicate_texts()
    sets = [make_shingles(text, similarity.words) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        connected_components(
            len(sets), brute_force_similar_pairs(sets, similarity.percent)
        ),
    )
    groups = find_near_duplicate_groups(
        make_corpus(spark, texts), similarity, cell_sets
    )
    assert collect_rows(groups, "doc_id", "n_shingles", "component_id") == list(
        expected
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = make_near_duplicate_texts()
    sets = [
        make_shingles(text) if texts.index(text) == doc_id else set()
        for doc_id, text in enumerate(texts)
    ]
    pairs = find_similar_pairs(make_corpus(spark, texts), cell_sets=5)
    assert collect_rows(
        pairs, "left_id", "right_id", "n_shared"
    ) == brute_force_similar_pairs(sets)


def test_deduplication_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    words = random_words(1, 14)
    long_doc_words = random_words(2, 200_000)
    ten_shingles, eight_shingles, five_shingles = (
        " ".join(words[:count]) for count in (14, 12, 9)
    )
    rows = [
        (5, ten_shingles),
        (5, ten_shingles),
        (7, eight_shingles),
        (None, ten_shingles),
        (9, five_shingles),
        (9, "another text"),
        (1, None),
        (2, None),
        (3, ""),
    ]
    rows += [
        (None, "no id"),
        (11, " ".join(long_doc_words)),
        (10, " ".join(long_doc_words[9000:])),
    ]
    input_df = with_extra_columns(
        documents(spark, rows), "place row digest node size component_id"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [
        (None, "no id"),
        (1, None),
        (2, None),
        (3, ""),
        (5, ten_shingles),
        (9, five_shingles),
        (9, "another text"),
        rows[-1],
    ]
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).count() == 0


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_reference_sql(
        jaccard_groups(spark, sample), "jaccard_components", sample
    )


@pytest.mark.parametrize("seed", range(10))
def test_tree_traversal_matches_brute_force(seed):
    rng = Random(seed)
    sets = [
        set(rng.sample(range(12), rng.randint(1, 11)))
        for _ in range(rng.randint(1, 60))
    ]
    tree_args = [np.array(list(tokens)) for tokens in sets], [
        len(tokens) for tokens in sets
    ]
    actual_pairs = sorted(
        (*sorted(pair), n_shared)
        for *pair, n_shared in similar_leaves(build_tree(*tree_args), 80)
    )
    assert actual_pairs == brute_force_similar_pairs(sets)
    merged_labels = merge_connected_labels(build_tree(*tree_args), range(len(sets)), 80)
    assert [merged_labels.get(i, i) for i in range(len(sets))] == connected_components(
        len(sets), actual_pairs
    )


def test_traversal_prunes_unrelated_subtrees():
    sets = [np.arange(50) + 50 * (i // 2) for i in range(512)]
    visited = []
    pairs = list(
        similar_leaves(
            build_tree(sets, [50] * 512), 80, lambda *nodes: visited.append(nodes)
        )
    )
    assert len(pairs) == 256
    assert len(visited) < 3 * len(sets)
