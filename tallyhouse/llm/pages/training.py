"""Train a gradient-boosted tree classifier that predicts whether a DOM node contains main text.

Training examples come from a bounded sample of the corpus and need no manual labelling:

- sampled pages with exactly one ``<article>`` provide labels for their unambiguous nodes;
- the words of each sampled page are used to generate synthetic layouts with known main text.

Pages whose elements have the ``data-main`` attribute are treated as manually labelled instead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, to_struct_array
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.pages.dom import DomForest
from tallyhouse.llm.pages.features import node_features
from tallyhouse.llm.pages.layouts import MAIN_MARK, SyntheticLayout
from tallyhouse.llm.tasks import Columns, with_arrow_columns
from tallyhouse.sources.scratch import Scratch

SAMPLE_PAGES = 200
NUM_LAYOUTS = 1600
NODES_PER_PAGE = 40

_EXAMPLES_SCHEMA = "examples array<struct<label: double, features: array<float>>>"
_FILLER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)
_POOL_WORDS, _LONGEST_WORD = 500, 40
_ROWS_PER_TASK = 16_000
# Feature subsampling keeps the model from relying on a single feature. The ensemble is too small to need
# MLlib checkpointing.
_GBT_PARAMS = dict(
    stepSize=0.4,
    minInstancesPerNode=10,
    featureSubsetStrategy="0.5",
    checkpointInterval=-1,
    seed=0,
)


def train_extractor(
    pages: DataFrame,
    model_path: str,
    sample_pages: int = SAMPLE_PAGES,
    layouts: int = NUM_LAYOUTS,
    nodes_per_page: int = NODES_PER_PAGE,
    trees: int = 20,
    depth: int = 6,
) -> None:
    """Train a model on the ``html`` column of ``pages`` and save it to ``model_path``, which must not exist yet.

    Training uses the ``sample_pages`` pages with the lowest hashes and about ``layouts`` synthetic
    layouts generated from their words, sampling at most ``nodes_per_page`` nodes from each. Layouts
    fall back to filler text when there are no words, such as when the input is empty.
    """
    with Scratch(pages.sparkSession, "extractor") as scratch:
        sampled_html_df = (
            pages.select(sanitize_text("html").alias("html"))
            .orderBy(F.xxhash64("html"))
            .limit(sample_pages)
        )
        blank_page_df = pages.sparkSession.range(1).select(F.lit(""))
        word_pools_df = with_arrow_columns(
            sampled_html_df.union(blank_page_df).distinct(),
            _sample_word_pools,
            "words string",
            F.col("html"),
        )
        sample_df, sample_size = scratch.store_and_measure(
            word_pools_df.withColumn("page", F.xxhash64("html")), F.count("*")
        )
        variants_df = sample_df.select(
            "words",
            "page",
            F.explode(F.sequence(F.lit(1), F.lit(-(-layouts // sample_size)))),
        )
        sources_df = (
            sample_df.select("html", "page", F.lit(0))
            .union(variants_df)
            .toDF("content", "page", "variant")
        )
        num_partitions = -(-(sample_size + layouts) * nodes_per_page // _ROWS_PER_TASK)
        partitioned_df = sources_df.withColumn(
            "seed", F.xxhash64("page", "variant")
        ).repartition(num_partitions, "seed")
        build_examples = partial(_build_examples, nodes_per_page=nodes_per_page)
        input_columns = map(F.col, ("content", "variant", "seed"))
        labelled_df = with_arrow_columns(
            partitioned_df.sortWithinPartitions("seed"),
            build_examples,
            _EXAMPLES_SCHEMA,
            *input_columns,
        )
        examples_df = scratch.store(labelled_df.select(F.inline("examples")))
        classifier = GBTClassifier(maxIter=trees, maxDepth=depth, **_GBT_PARAMS)
        classifier.fit(
            examples_df.coalesce(num_partitions).withColumn(
                "features", array_to_vector("features")
            )
        ).save(model_path)


def _sample_word_pools(pages: pa.Array) -> Columns:
    """Sample words evenly from each page, capping their count and length to keep synthetic layouts small."""

    def sample_words(page: str) -> str:
        words = [
            word
            for text in DomForest([page]).texts
            for word in text.split()
            if len(word) <= _LONGEST_WORD
        ]
        return " ".join(words[:: len(words) // _POOL_WORDS + 1]) or _FILLER_TEXT

    return dict(words=list(map(sample_words, pages.to_pylist())))


def _build_examples(
    contents: pa.Array, variants: pa.Array, seeds: pa.Array, nodes_per_page: int
) -> Columns:
    """Build labelled node examples from each original page (variant 0) or a synthetic layout of its words."""
    seeds = seeds.to_pylist()
    forest = DomForest(
        SyntheticLayout(content.split(), seed).html() if variant else content
        for content, variant, seed in zip(
            contents.to_pylist(), variants.to_pylist(), seeds
        )
    )
    features = node_features(forest)
    is_main, is_boilerplate = _label_text_runs(forest, features)
    contains_main = forest.below(is_main) > 0
    is_labelled = (
        contains_main | (forest.below(is_boilerplate) == features["runs"])
    ) & (features["runs"] > 0)
    labelled_nodes = np.flatnonzero(is_labelled)
    nodes_by_page = np.split(
        labelled_nodes, np.searchsorted(labelled_nodes, forest.roots[1:])
    )
    frequencies = (
        features["alike_siblings"] * features["alike_siblings"][forest.parents]
    )

    def sample_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
        """Sample nodes, favouring rare types so that a long article's paragraphs don't crowd out its title."""
        sort_keys = (
            np.random.default_rng(abs(seed)).random(len(nodes)) * frequencies[nodes]
        )
        return nodes[np.argsort(sort_keys)[:nodes_per_page]]

    sampled_nodes = np.concatenate(list(map(sample_nodes, nodes_by_page, seeds)))
    feature_matrix = np.column_stack(
        [values[sampled_nodes] for values in features.values()]
    ).astype(np.float32)
    feature_vectors = pa.FixedSizeListArray.from_arrays(
        feature_matrix.ravel(), len(features)
    )
    examples = to_struct_array(
        label=contains_main[sampled_nodes].astype(float), features=feature_vectors
    )
    return dict(
        examples=to_list_array(forest.pages[sampled_nodes], len(contents), examples)
    )


def _label_text_runs(
    forest: DomForest, features: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the text runs labelled as main text and as boilerplate. Ambiguous runs are in neither."""
    is_text = forest.chars > 0
    parents = forest.parents
    has_label_attr = np.array(
        [MAIN_MARK in attributes.split() for attributes in forest.attributes]
    )
    use_explicit_labels = forest.below(has_label_attr)[forest.roots][forest.pages] > 0
    use_markup_labels = ~use_explicit_labels & (features["page_has_tag_article"] == 1)
    is_plain_block = (features["tag_paragraph"] | features["tag_title"]) > features[
        "has_name"
    ]
    is_in_body = is_plain_block[parents] & (
        features["tag_article"][parents[parents]] > 0
    )
    is_confident_main = (
        is_in_body & (features["link_density"] < 0.5) & (features["set_apart"] == 0)
    )
    is_confident_boilerplate = (features["inside_tag_article"] == 0) & (
        features["set_apart"] > 0
    )
    is_main = (
        use_explicit_labels & has_label_attr[parents]
        | use_markup_labels & is_confident_main
    )
    is_boilerplate = (
        use_explicit_labels & ~has_label_attr[parents]
        | use_markup_labels & is_confident_boilerplate
    )
    return is_text & is_main, is_text & is_boilerplate
