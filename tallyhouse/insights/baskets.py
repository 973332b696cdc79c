"""Market basket analysis: items frequently bought in the same expense."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.items import split_items
from tallyhouse.functions.text import digest
from tallyhouse.operators.joins import lookup_join
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.scratch import Scratch, tidy

# Minimum support for a pair, as an absolute basket count and as a fraction (1 / ONE_IN) of all baskets.
MIN_BASKETS, ONE_IN = 2, 2000


def find_frequent_pairs(
    entries: DataFrame, support_denominator: int = ONE_IN
) -> DataFrame:
    """Return item pairs with support of at least ``1 / support_denominator``, with their confidence and lift.

    A basket is the set of items in one expense. By the Apriori property (Agrawal and Srikant, 1994), a
    pair cannot be more frequent than either of its items, so infrequent items are pruned before pairing.
    Pruning is lossless and leaves at most ``support_denominator`` times the mean basket size in distinct
    items, regardless of data volume. Expenses with identical text are processed as one weighted basket.
    """
    scratch = Scratch(entries.sparkSession, "baskets")
    weighted_baskets = entries.groupBy("items").agg(F.count("*").alias("weight"))
    basket_items, basket_count = scratch.store_and_measure(
        weighted_baskets.withColumn("basket", digest("items")).select(
            "basket",
            "weight",
            F.posexplode(F.array_distinct(split_items("items"))).alias("place", "item"),
        ),
        F.zeroifnull(F.sum(F.when(F.col("place") == 0, F.col("weight")))),
    )
    min_support_count = max(MIN_BASKETS, -(-basket_count // support_denominator))
    frequent_items = scratch.store(
        basket_items.groupBy("item")
        .agg(F.sum("weight").alias("baskets"))
        .filter(F.col("baskets") >= min_support_count)
    )
    later_items = F.slice("kept", F.col("place") + 2, F.array_size("kept"))
    pair_count = F.col("pair_count")
    return (
        lookup_join(basket_items, frequent_items, "item", how="inner")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list(F.struct("item", "baskets"))).alias("kept"))
        .select("weight", "kept", F.posexplode("kept").alias("place", "a"))
        .select("weight", "a", F.explode(later_items).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("pair_count"))
        .filter(pair_count >= min_support_count)
        .select(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            pair_count,
            (pair_count / F.col("a.baskets")).alias("confidence"),
            (
                pair_count
                * float(basket_count)
                / (F.col("a.baskets").cast("double") * F.col("b.baskets"))
            ).alias("lift"),
        )
    )


@tidy
def items_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Find item pairs that frequently occur in the same expense, with their confidence and lift.

    A pair must occur in at least two expenses and at least one in 2,000 expenses with items. ``confidence``
    is the fraction of expenses containing the first item that also contain the second. ``lift`` is the ratio
    of observed co-occurrence to that expected if the items were independent.
    """
    return find_frequent_pairs(Silver(spark, source).entries)
