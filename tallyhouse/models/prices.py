"""Impute missing expense prices from their item descriptions.

An expense's price is the sum of its item costs. Each cost is estimated from text features called cues:
the item's full description and each of its words. Frequent, low-variance cues get more weight, so an
exact match dominates and a product outweighs a brand or a quantity. An item with no known cue falls
back to the global mean log cost. The model is a lookup table of cues, which may be of any size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.functions.dates import timestamp_ntz_lit
from tallyhouse.functions.items import split_items
from tallyhouse.functions.text import digest
from tallyhouse.operators.joins import lookup_join
from tallyhouse.silver.tables import Silver
from tallyhouse.sources.scratch import materialize, tidy

TEST_PERIOD_START = date(2025, 9, 1)
# Sentinel cue added to every item during training, so that its row holds the global mean log cost.
ANY_ITEM = ""
# Prior variance of a cue's log cost, before any observations.
PRIOR_VARIANCE = 0.25


def _basket_items() -> Column:
    """Split an expense into items, treating the whole text as one item if none are found."""
    return F.coalesce(
        F.nullif(split_items("items"), F.array().cast("array<string>")),
        F.array(F.lower("items")),
    )


def _extract_cues() -> Column:
    exact_match_cue = F.concat(F.lit("="), F.col("item"))
    return F.array_union(
        F.array(exact_match_cue), F.regexp_extract_all("item", F.lit(r"\S+"), 0)
    )


def fit_cue_costs(training_df: DataFrame) -> DataFrame:
    """Compute the weighted mean log cost and a confidence weight (``trust``) for each ``cue``."""
    basket_size = F.array_size("basket")
    log_cost = F.col("log_cost")
    weight = F.col("weight")
    # Downweight multi-item expenses, since an evenly split price is a poor estimate of each item's cost.
    observations = (
        training_df.select("price", _basket_items().alias("basket"))
        .withColumns(
            {
                "log_cost": F.log1p(F.col("price").cast("double") / basket_size),
                "weight": F.pow(basket_size, -4),
            }
        )
        .withColumn("item", F.explode_outer("basket"))
        .withColumn("cue", F.explode(F.array_append(_extract_cues(), ANY_ITEM)))
    )
    total_weight = F.sum(weight)
    mean = F.sum(weight * log_cost) / total_weight
    sum_sq_deviations = F.greatest(
        F.sum(weight * log_cost * log_cost) - total_weight * mean * mean, F.lit(0.0)
    )
    variance = (sum_sq_deviations + PRIOR_VARIANCE) / total_weight
    return observations.groupBy("cue").agg(
        mean.alias("log_cost"), F.pow(variance, -2).alias("trust")
    )


def with_estimated_price(descriptions: DataFrame, cue_costs: DataFrame) -> DataFrame:
    """Add ``estimated_price`` to rows with distinct ``items``. The estimate is 0 if ``cue_costs`` is empty."""
    keyed_df = descriptions.withColumn("text_id", digest("items"))
    cues = keyed_df.select(
        "text_id", F.posexplode(_basket_items()).alias("place", "item")
    ).select("text_id", "place", F.explode(_extract_cues()).alias("cue"))
    log_cost = F.sum(F.col("trust") * F.col("log_cost")) / F.sum("trust")
    default_log_cost = (
        cue_costs.filter(F.col("cue") == ANY_ITEM)
        .agg(F.zeroifnull(F.max("log_cost")))
        .scalar()
    )
    item_costs = (
        lookup_join(cues, cue_costs, "cue")
        .groupBy("text_id", "place")
        .agg(log_cost.alias("log_cost"))
        .select(
            "text_id", F.expm1(F.coalesce("log_cost", default_log_cost)).alias("cost")
        )
    )
    estimates = item_costs.groupBy("text_id").agg(
        F.round(F.sum("cost"), 2).alias("estimated_price")
    )
    return keyed_df.join(estimates, "text_id").drop("text_id")


def suggest_prices(
    entries: DataFrame, test_from: date = TEST_PERIOD_START
) -> DataFrame:
    """Estimate a price for each description that has a missing price or was priced in the test period.

    Training uses only plausible prices recorded before ``test_from``, so later ones can measure the error.
    """
    described_entries = entries.filter(F.col("items").isNotNull())
    price = F.col("price")
    in_test_period = F.col("entry_created_at") >= timestamp_ntz_lit(test_from)
    scoring_df = (
        described_entries.filter(
            price.isNull() | (money.is_plausible_price(price) & in_test_period)
        )
        .groupBy("items")
        .agg(F.count_if(price.isNull()).alias("missing_count"))
    )
    cue_costs = fit_cue_costs(
        described_entries.filter(money.is_plausible_price(price) & ~in_test_period)
    )
    return with_estimated_price(
        materialize(scoring_df, "wordings"), materialize(cue_costs, "costs")
    )


@tidy
def estimate_missing_prices(
    spark: SparkSession, source: str, test_from: date = TEST_PERIOD_START
) -> DataFrame:
    """Estimate missing or unparseable prices from the costs of the items in each description.

    Returns one row per description that has a missing price or was priced on or after ``test_from``.
    Training uses only earlier prices, so the later ones serve as a test set.
    """
    return suggest_prices(Silver(spark, source).entries, test_from)
