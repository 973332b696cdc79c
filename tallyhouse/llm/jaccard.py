"""Exact Jaccard similarity join on the word shingles of documents.

A single signature tree over the whole corpus would have saturated bitmaps near its root. Instead, Spark
partitions the sets into cells of bounded size, such that any two similar sets share at least one cell,
and each cell is joined by traversing its own tree. Groups are found in two passes:

1. Compare sets with the same minimum or maximum shingle. This connects almost all near-duplicates at
   a cost linear in their number.
2. Compare sets that are not yet connected and share one of their rarest shingles, as similar sets must
   (the prefix and position filters of Xiao et al., WWW 2008). This makes the result exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.graphs.components import connected_components
from tallyhouse.llm.arrays import run_starts
from tallyhouse.llm.columns import text_digest, document_order, sanitize_text
from tallyhouse.llm.scratch import CorpusScratch
from tallyhouse.llm.shingles import (
    SimilarityConfig,
    build_candidate_sets,
    fingerprint_distinct_texts,
)
from tallyhouse.llm.signature_trees import (
    Node,
    build_tree,
    merge_connected_labels,
    similar_leaves,
)
from tallyhouse.llm.tasks import Columns, map_groups
from tallyhouse.operators.joins import lookup_join

# Average number of sets per block partition. A large set counts once per _SHINGLES_PER_SET shingles.
SETS_PER_CELL = 128
_SHINGLES_PER_SET = 2048


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each row.

    ``component_id`` is the lowest id in the row's connected component of similar documents, and
    ``representative_id`` is the lowest id with identical text. A text that is null or has no words
    matches nothing, so both equal its own id. Duplicate rows get identical results. A row with a null id
    still connects other rows, but never supplies a group's id. Other columns are ignored.
    """
    scratch = CorpusScratch(documents.sparkSession, "jaccard")
    texts = _cluster_texts(documents, similarity, cell_sets, scratch)
    rows = lookup_join(
        documents.select("doc_id", text_digest(sanitize_text()).alias("digest")),
        texts,
        "digest",
    )
    id_columns = {
        name: F.coalesce(name, "doc_id").alias(name)
        for name in ("component_id", "representative_id")
    }
    return rows.select(
        "doc_id", F.coalesce("size", F.lit(0)).alias("n_shingles"), *id_columns.values()
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, preserving the input columns.

    The row with the lowest id is kept, with ties broken by text digest. Duplicate rows are kept only once.
    Rows without words belong to no group and are only deduplicated on id and text.
    """
    scratch = CorpusScratch(documents.sparkSession, "jaccard")
    texts = _cluster_texts(documents, similarity, cell_sets, scratch)
    key_columns = ["order", "digest"]
    rows = documents.select(
        document_order(), text_digest(sanitize_text()), F.struct("*")
    ).toDF(*key_columns, "row")
    rows = rows.dropDuplicates(key_columns).join(
        texts.filter("is_first").select(*key_columns, "is_first"), key_columns, "left"
    )
    return rows.filter(
        F.col("is_first") | ~sanitize_text("row.text").rlike(r"\S")
    ).select("row.*")


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return ``left_id``, ``right_id``, ``n_shared`` and ``jaccard`` for every similar pair of distinct texts.

    Each text is identified by its lowest id, the ``representative_id`` of :func:`find_near_duplicate_groups`.
    The number of pairs is quadratic in the size of a near-duplicate group, so prefer the groups.
    """
    scratch = CorpusScratch(documents.sparkSession, "jaccard")
    texts = fingerprint_distinct_texts(documents, similarity, scratch)
    sets = build_candidate_sets(documents, texts, similarity, scratch)
    sets = sets.withColumns({"label": F.col("node"), "block": F.array_min("shingles")})
    find_pairs = partial(_pairs_in_cells, percent=similarity.percent)
    cells = _join_shingle_sets(
        _build_prefix_cells(sets, similarity, cell_sets, scratch), sets
    )
    pairs = map_groups(
        cells,
        "cell",
        find_pairs,
        "one long, other long, n_shared long",
        "lowest",
        "size",
    ).distinct()
    node_lookup = texts.select("node", "size", "representative_id")
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs, node_lookup.toDF(side, f"{side}_size", f"{side}_id"), side
        )
    ids = F.sort_array(F.array("one_id", "other_id"))
    jaccard = F.col("n_shared") / (
        F.col("one_size") + F.col("other_size") - F.col("n_shared")
    )
    scored_pairs = pairs.select(
        ids[0].alias("left_id"),
        ids[1].alias("right_id"),
        "n_shared",
        jaccard.alias("jaccard"),
    )
    return scratch.finish(scored_pairs)


def _cluster_texts(
    documents: DataFrame,
    similarity: SimilarityConfig,
    cell_sets: int,
    scratch: CorpusScratch,
) -> DataFrame:
    """Return one row per distinct text that has words, with its group's lowest id and an ``is_first`` flag."""
    texts = fingerprint_distinct_texts(documents, similarity, scratch)
    labels = _connect(
        build_candidate_sets(documents, texts, similarity, scratch),
        similarity,
        cell_sets,
        scratch,
    )
    non_empty_texts = texts.filter("size > 0").drop("probes")
    labelled = scratch.store(
        non_empty_texts.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
    )
    sort_key = F.struct("order", "digest")
    component_id = F.min("representative_id").alias("component_id")
    components = labelled.groupBy("label").agg(
        component_id, F.min(sort_key).alias("first")
    )
    clustered = lookup_join(labelled, components, "label").withColumn(
        "is_first", sort_key == F.col("first")
    )
    return scratch.finish(clustered.drop("node", "label", "first"))


def _connect(
    sets: DataFrame,
    similarity: SimilarityConfig,
    cell_sets: int,
    scratch: CorpusScratch,
) -> DataFrame:
    """Return each set's ``node`` and the ``label`` of its connected component."""

    def merge_labels(labelled: DataFrame, cells: DataFrame) -> DataFrame:
        find_edges = partial(_links_in_cells, percent=similarity.percent)
        edges = map_groups(
            _join_shingle_sets(cells, labelled),
            "cell",
            find_edges,
            "src long, dst long",
            "lowest",
            "label",
        )
        merged = lookup_join(
            labelled,
            connected_components(edges, scratch).toDF("label", "merged"),
            "label",
        )
        return merged.withColumn("label", F.coalesce("merged", "label")).drop("merged")

    sets = sets.withColumn("label", F.col("node"))
    # Small cells have no downside in the first pass, and they spread a large group more evenly across tasks.
    sets = scratch.store(
        merge_labels(sets, _build_min_max_cells(sets, max(cell_sets // 4, 2)))
    )
    # Give each large group its own block, so its sets need not probe each other's blocks for a single non-member.
    large_groups = sets.groupBy("label").count().filter(F.col("count") > cell_sets)
    blocking_key = F.when(F.col("count").isNull(), F.array_min("shingles")).otherwise(
        F.xxhash64("label")
    )
    with_blocks = lookup_join(sets, large_groups, "label").withColumn(
        "block", blocking_key
    )
    return merge_labels(
        sets, _build_prefix_cells(with_blocks, similarity, cell_sets, scratch)
    ).select("node", "label")


def _build_min_max_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Assign sets to cells by minimum and maximum shingle, replicating a block's most central set to all its cells."""
    blocking_keys = F.array_distinct(
        F.array(F.array_min("shingles"), F.array_max("shingles"))
    )
    members = sets.select(
        "node", "size", "centrality", F.explode(blocking_keys).alias("block")
    )
    blocks = (
        members.groupBy("block")
        .agg(
            _num_partitions(cell_sets).alias("parts"),
            F.max_by("node", "centrality").alias("hub"),
            F.count("*").alias("sets"),
        )
        .filter("sets > 1")
    )
    partitions = _target_partitions("parts", F.col("node") != F.col("hub"))
    assignments = lookup_join(members, blocks, "block", how="inner").select(
        "node", "block", F.explode(partitions).alias("part")
    )
    return assignments.select("node", F.xxhash64("block", "part").alias("cell"))


def _build_prefix_cells(
    sets: DataFrame,
    similarity: SimilarityConfig,
    cell_sets: int,
    scratch: CorpusScratch,
) -> DataFrame:
    """Assign sets to cells so that any two similar sets with different labels share a cell.

    Each set is indexed in one block (as a "host"). It probes a block once (as a "visitor") if a set
    indexed there is no larger, has a different label and shares one of its rarest shingles. A block's
    index and probe sides are partitioned separately, and each cell pairs one partition from each side.
    """
    size = F.col("size")

    def explode_prefixes(min_overlap: Column) -> DataFrame:
        """Return each set's prefix shingles, with the maximum size of a match that shares no earlier shingle."""
        num_shared = F.size("shingles").cast("long")
        prefix = F.slice(
            "shingles",
            1,
            F.greatest(num_shared - min_overlap + 1, F.lit(0)).cast("int"),
        )
        exploded = F.posexplode(prefix).alias("place", "shingle")
        rows = sets.select(
            "node", "block", "label", "size", num_shared.alias("shared"), exploded
        )
        return rows.withColumn(
            "reach", similarity.largest_partner(size, F.col("shared") - F.col("place"))
        )

    prefix_index = (
        explode_prefixes(similarity.least_overlap_with_larger(size))
        .groupBy("shingle", "block")
        .agg(
            F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                "only_label"
            ),
            F.min("size").alias("smallest"),
            F.max("reach").alias("host_reach"),
        )
    )
    size_filter = (F.col("smallest") <= F.least("size", "reach")) & (
        size <= F.col("host_reach")
    )
    matched = lookup_join(
        explode_prefixes(similarity.least_overlap(size)).drop("block"),
        prefix_index,
        "shingle",
        how="inner",
    )
    candidates = matched.filter(
        size_filter & ~F.col("only_label").eqNullSafe(F.col("label"))
    )
    probe_sets = candidates.select(
        "node", "size", "block", F.lit(False).alias("is_host")
    ).distinct()
    members = scratch.store(
        probe_sets.union(sets.select("node", "size", "block", F.lit(True)))
    )

    is_indexed = F.col("is_host")
    blocks = (
        members.groupBy("block")
        .agg(
            _num_partitions(cell_sets, is_indexed).alias("host_parts"),
            _num_partitions(cell_sets, ~is_indexed).alias("visitor_parts"),
        )
        .filter("visitor_parts > 0")
    )
    return (
        lookup_join(members, blocks, "block", how="inner")
        .withColumn(
            "host_part", F.explode(_target_partitions("host_parts", is_indexed))
        )
        .withColumn(
            "visitor_part", F.explode(_target_partitions("visitor_parts", ~is_indexed))
        )
        .select("node", F.xxhash64("block", "host_part", "visitor_part").alias("cell"))
        .distinct()
    )


def _num_partitions(cell_sets: int, condition: Column | None = None) -> Column:
    """Return the number of partitions for a block, counting only sets that satisfy ``condition`` if given."""
    weight = F.greatest(F.col("size") / _SHINGLES_PER_SET, F.lit(1))
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight)) / cell_sets
    )


def _target_partitions(num_partitions_col: str, is_hash_partitioned: Column) -> Column:
    partition_id = F.pmod(F.xxhash64("node", "block"), F.col(num_partitions_col))
    return F.when(is_hash_partitioned, F.array(partition_id)).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col(num_partitions_col) - 1)
    )


def _join_shingle_sets(cells: DataFrame, sets: DataFrame) -> DataFrame:
    set_lookup = sets.select(
        "node", "label", "size", "shingles", F.array_min("shingles").alias("lowest")
    )
    return lookup_join(cells, set_lookup, "node", how="inner")


def _iter_signature_trees(cells: pa.RecordBatch) -> Iterator[tuple[Node, list[int]]]:
    """Yield the signature tree and labels of each cell with more than one distinct label."""
    labels, sizes = (cells[name].to_numpy().tolist() for name in ("label", "size"))
    shingles = cells["shingles"].to_numpy(zero_copy_only=False)
    bounds = [*np.flatnonzero(run_starts(cells["cell"].to_numpy())), cells.num_rows]
    for cell in map(slice, bounds, bounds[1:]):
        if len(set(labels[cell])) > 1:
            yield build_tree(shingles[cell], sizes[cell]), labels[cell]


def _links_in_cells(cells: pa.RecordBatch, percent: int) -> Columns:
    edges = [
        edge
        for tree, labels in _iter_signature_trees(cells)
        for edge in merge_connected_labels(tree, labels, percent).items()
    ]
    return dict(zip(("src", "dst"), np.array(edges, np.int64).reshape(-1, 2).T))


def _pairs_in_cells(cells: pa.RecordBatch, percent: int) -> Columns:
    pairs = (
        (*sorted((labels[left], labels[right])), overlap)
        for tree, labels in _iter_signature_trees(cells)
        for left, right, overlap in similar_leaves(tree, percent)
    )
    return dict(
        zip(("one", "other", "n_shared"), np.fromiter(pairs, np.dtype((np.int64, 3))).T)
    )
