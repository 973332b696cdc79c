"""Item-level analytics: item extraction, categorization and spelling variants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.items import split_items
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.edits import find_most_frequent_neighbours
from tallyhouse.operators.frequent import approx_frequent_values
from tallyhouse.operators.keywords import KeywordRules
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.scratch import materialize, tidy

NUM_FAVOURITES = 3
# Minimum item length for misspelling detection (shorter items are too similar to each other), and
# minimum ratio of canonical frequency to variant frequency.
MIN_SPELLING_LENGTH, RARITY = 4, 5
# Minimum share of all occurrences for an item to be reported as frequent, and the error tolerance.
FREQUENT_SHARE = 0.0045
FREQUENT_TOLERANCE = 0.0005


def _explode_items(entries: DataFrame, *columns: str) -> DataFrame:
    return entries.select(*columns, F.explode(split_items("items")).alias("item"))


def compute_item_statistics(entries: DataFrame) -> DataFrame:
    """Compute each item's frequency, and the count and total full price of the expenses containing it."""
    # Sorting the basket makes duplicates adjacent, so first occurrences can be found without a shuffle.
    is_first = ~F.col("item").eqNullSafe(F.get("basket", F.col("place") - 1))
    return (
        entries.select("price", F.sort_array(split_items("items")).alias("basket"))
        .select("*", F.posexplode_outer("basket").alias("place", "item"))
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if(is_first).alias("entry_count"),
            money.total(F.when(is_first, F.col("price"))).alias("total_spent"),
        )
    )


def compute_spend_by_category(entries: DataFrame, rules: KeywordRules) -> DataFrame:
    """Aggregate spending by category and keyword, splitting each expense's price evenly across its items."""
    # Pre-aggregate by item so the rules are evaluated only once per distinct item.
    item_totals = (
        entries.filter(F.col("price").isNotNull())
        .select("price", split_items("items").alias("basket"))
        .select(
            "basket",
            money.split_evenly(F.col("price"), F.array_size("basket")).alias("cost"),
        )
        .select("cost", F.explode_outer("basket").alias("item"))
        .filter(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count("*").alias("item_count"), money.total("cost").alias("total_spent"))
    )
    return (
        rules.categorize(item_totals)
        .groupBy("category", F.col("keyword").alias("subcategory"))
        .agg(
            F.sum("item_count").alias("item_count"),
            money.total("total_spent").alias("total_spent"),
        )
        .withColumn(
            "avg_price", money.split_evenly(F.col("total_spent"), F.col("item_count"))
        )
    )


def find_favourite_items(
    entries: DataFrame, rules: KeywordRules, how_many: int = NUM_FAVOURITES
) -> DataFrame:
    """Return each payer's most frequently bought items per category, breaking ties in code-point order."""
    purchase_counts = (
        _explode_items(entries.filter(is_non_empty("paid_by")), "paid_by")
        .groupBy("paid_by", "item")
        .agg(F.count("*").alias("frequency"))
    )
    # Spark pushes the rank limit down, so each task shuffles only its top rows per group.
    rank_window = Window.partitionBy("paid_by", "category").orderBy(
        F.desc("frequency"), "item"
    )
    return (
        rules.categorize(purchase_counts)
        .select(
            "paid_by",
            "category",
            F.row_number().over(rank_window).alias("item_rank"),
            "item",
            "frequency",
        )
        .filter(F.col("item_rank") <= how_many)
    )


def find_misspellings(
    entries: DataFrame, min_frequency_ratio: int = RARITY
) -> DataFrame:
    """Find digit-free items at edit distance 1 from an item at least ``min_frequency_ratio`` times as frequent."""
    vocabulary = (
        _explode_items(entries)
        .filter(
            (F.length("item") >= MIN_SPELLING_LENGTH) & ~F.col("item").rlike("[0-9]")
        )
        .groupBy(F.col("item").alias("text"))
        .agg(F.count("*").alias("frequency"))
    )
    return find_most_frequent_neighbours(
        materialize(vocabulary, "vocabulary"), min_frequency_ratio
    ).select(
        F.col("text").alias("variant"),
        F.col("neighbour").alias("canonical"),
        F.col("frequency").alias("variant_frequency"),
        F.col("neighbour_frequency").alias("canonical_frequency"),
    )


def extract_items(spark: SparkSession, source: str) -> DataFrame:
    """Split expenses into items and report each item's frequency and the total price of its expenses.

    Text is split on commas, ``&``, ``+``, ``/``, line breaks, ``and`` and ``with``, and lowercased. Stop
    words and tokens shorter than three characters are dropped. An expense's full price is attributed to each
    of its items, so the totals overlap; ``category_spend`` splits prices across items instead.
    """
    return compute_item_statistics(Silver(spark, source).entries)


def categorize_by_rules(spark: SparkSession, source: str) -> DataFrame:
    """Categorize each distinct item using the first matching keyword rule.

    Keywords match whole words only, and the rule with the lowest id takes precedence. The matched rule is
    included so that misclassifications can be traced. Unmatched items are categorized as ``other``.
    """
    silver = Silver(spark, source)
    return silver.keyword_rules.categorize(_explode_items(silver.entries).distinct())


def category_spend(spark: SparkSession, source: str) -> DataFrame:
    """Attribute spending to categories and keywords by splitting each expense across its items.

    Each item gets an equal share of the expense's price, rounded to cents. Returns one row per category and
    matched keyword (``subcategory``), which is null for unmatched items.
    """
    silver = Silver(spark, source)
    return compute_spend_by_category(silver.entries, silver.keyword_rules)


def top_items_per_user(
    spark: SparkSession, source: str, how_many: int = NUM_FAVOURITES
) -> DataFrame:
    """List each payer's most frequently bought items per category (top three by default).

    Returns one row per payer, category and rank, including the ``other`` category. Ties are broken by item
    in code-point order.
    """
    silver = Silver(spark, source)
    return find_favourite_items(silver.entries, silver.keyword_rules, how_many)


@tidy
def item_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map rare item misspellings to their canonical spelling, so keyword rules need not list them.

    An item is a variant if a single-character insertion, deletion, substitution or adjacent transposition
    yields an item at least five times as frequent. The most frequent such item is its ``canonical`` form.
    Items with digits or fewer than four characters are excluded; otherwise the search is exhaustive.
    """
    return find_misspellings(Silver(spark, source).entries)


@tidy
def approx_frequent_items(spark: SparkSession, source: str) -> DataFrame:
    """Find items that account for about 0.5% or more of all occurrences, with approximate counts.

    Uses a fixed number of counters to avoid shuffling the full vocabulary. Items below 0.4% are never
    reported, and the count error is at most 0.05% of all occurrences, regardless of row order.
    """
    return approx_frequent_values(
        _explode_items(Silver(spark, source).entries),
        "item",
        FREQUENT_SHARE,
        FREQUENT_TOLERANCE,
    )
