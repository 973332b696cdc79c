"""Train a classifier on manually labelled items to categorise descriptions that the keyword rules miss."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import ITEM_LABELS
from tallyhouse.models.store import save_model
from tallyhouse.operators.keywords import UNCATEGORIZED
from tallyhouse.sources.inputs import open_table_source
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "item_categories"
HOLDOUT_MODULUS = 5
NUM_HASH_FEATURES = 2**15
SMOOTHING = 0.02

# Extract word unigrams, word bigrams and character 4-grams. Bigrams distinguish "fried rice" from "rice",
# and character n-grams tolerate misspellings. Digits are dropped because they only indicate quantities.
_TOKENIZE_SQL = r"""
SELECT * EXCEPT (_words), concat(
    regexp_extract_all(_words, r'(?=( \S+ ))'),
    regexp_extract_all(_words, r'(?=( \S+ \S+ ))'),
    regexp_extract_all(_words, r'(?=(.\S\S.))')
) AS tokens
FROM (
    SELECT *, regexp_replace(' ' || lower(upper(coalesce(item, ''))) || ' ', r'[^\p{L}\p{M}]+', ' ') AS _words
    FROM __THIS__
)
"""


def train_categorizer(labels: DataFrame) -> PipelineModel:
    """Train a model that adds ``predicted_category`` to any DataFrame with an ``item`` column.

    Naive Bayes trains in one pass and tolerates some label noise, and feature hashing keeps the
    model size fixed. With no labels, the model always predicts ``other``.
    """
    if labels.isEmpty():
        fallback_sql = (
            f"SELECT *, '{UNCATEGORIZED}' AS predicted_category FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(labels)
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(labels))


def learn_item_categories(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train and save an item classifier, and return its predictions on the 20% holdout set.

    Training on ``item_labels`` lets the model classify misspellings and products that no keyword rule
    covers. Labels whose id is divisible by 5 are held out. The model is saved under ``models`` in ``target``.
    """
    labels = open_table_source(spark, source).read(ITEM_LABELS)
    valid_labels = labels.filter(
        F.col("category").isNotNull() & F.col("item").rlike(r"(?U)\S")
    )
    is_held_out = F.pmod("label_id", F.lit(HOLDOUT_MODULUS)) == 0
    model = train_categorizer(valid_labels.filter(~is_held_out))
    save_model(Warehouse.for_output(spark, target), MODEL_NAME, model)
    return model.transform(valid_labels.filter(is_held_out)).select(
        *ITEM_LABELS.columns, "predicted_category"
    )
