"""Extract main text by scoring DOM nodes with a trained model and selecting each page's highest-scoring subtree."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.pages.dom import DomForest
from tallyhouse.llm.pages.features import node_features
from tallyhouse.llm.tasks import Columns, with_arrow_columns


@dataclass(frozen=True)
class NodeScorer:
    """A saved MLlib tree ensemble flattened into arrays, so parsing and scoring can run in the same task.

    A leaf's left and right child indices point to the leaf itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Self:
        weights_df = spark.read.parquet(f"{model_path}/treesMetadata").toDF(
            "treeID", "metadata", "weight"
        )
        nodes_df = (
            spark.read.parquet(f"{model_path}/data")
            .join(weights_df, "treeID")
            .select("treeID", "weight", "nodeData.*")
        )
        is_leaf = F.col("leftChild") < 0
        table = nodes_df.select(
            "treeID",
            "id",
            F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
                "threshold"
            ),
            F.when(is_leaf, F.col("id")).otherwise(F.col("leftChild")).alias("left"),
            F.when(is_leaf, F.col("id")).otherwise(F.col("rightChild")).alias("right"),
            (F.col("prediction") * F.col("weight")).alias("value"),
        ).toArrow()
        columns = table.sort_by([("treeID", "ascending"), ("id", "ascending")]).columns
        _, ids, feature, threshold, left, right, value = (
            column.to_numpy() for column in columns
        )
        tree_offsets = np.arange(len(ids)) - ids
        return cls(
            np.flatnonzero(ids == 0),
            feature,
            threshold,
            left + tree_offsets,
            right + tree_offsets,
            value,
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute each node's margin from an ``(n_features, n_nodes)`` matrix. Positive margins indicate main text."""
        columns = np.arange(features.shape[1])
        scores = np.zeros(features.shape[1])
        for root in self.roots:
            current = np.full(len(columns), root)
            while (self.left[current] != current).any():
                current = np.where(
                    features[self.feature[current], columns] <= self.threshold[current],
                    self.left[current],
                    self.right[current],
                )
            scores += self.value[current]
        return scores


def extract_main_text(pages: DataFrame, scorer: NodeScorer) -> DataFrame:
    """Extract the main ``text`` from each page's full ``html`` and add its length in code points as ``n_chars``.

    The article's blocks are joined with single spaces in document order, with character references
    decoded and whitespace collapsed. The text is empty if the HTML is null, empty or has no article.
    Malformed and truncated markup is supported. Rows are processed independently, with no
    deduplication or shuffle.
    """
    extracted_df = with_arrow_columns(
        pages,
        partial(_extract_main_texts, scorer=scorer),
        "text string",
        sanitize_text("html"),
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def select_optimal_nodes(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises the total score while including every selected node's ancestors.

    A node's gain is its own score plus the positive gains of its children. This keeps a low-scoring
    wrapper that contains the article, and prunes a high-scoring paragraph along with its comment section.
    """
    gains = scores.tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return forest.above((np.array(gains) <= 0).astype(np.int64)) == 0


def _extract_main_texts(pages: pa.Array, scorer: NodeScorer) -> Columns:
    forest = DomForest(pages.to_pylist())
    features = node_features(forest)
    scores = scorer.margins(np.array(list(features.values()), np.float32)) * (
        features["runs"] > 0
    )
    selected_nodes = np.flatnonzero(
        select_optimal_nodes(forest, scores) & (forest.chars > 0)
    )
    blocks = pa.array(
        [forest.texts[node] for node in selected_nodes.tolist()], pa.string()
    )
    return dict(
        text=pc.binary_join(
            to_list_array(forest.pages[selected_nodes], len(pages), blocks), " "
        )
    )
