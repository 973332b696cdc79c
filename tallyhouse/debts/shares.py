"""Split expenses into per-member shares and aggregate them into balances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import TOTAL_TYPE
from tallyhouse.functions import money
from tallyhouse.functions.members import list_pieces
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.reshape import as_rows
from tallyhouse.silver.tables import Silver

PAIR_KEYS = ["first", "second"]


def compute_member_shares(entries: DataFrame) -> DataFrame:
    """Return one row per listed member who owes the payer a share of an expense.

    The price is divided by the length of the member list, including blanks, duplicates and the payer,
    and rounded to cents. Blanks and the payer are then dropped. A member listed twice owes two shares.
    """
    return (
        entries.filter(is_non_empty("paid_by") & F.col("price").isNotNull())
        .select(
            F.col("paid_by").alias("creditor"),
            "date",
            "price",
            list_pieces("owed_by").alias("members"),
        )
        .withColumn("member_count", F.array_size("members"))
        .withColumn("share", money.split_evenly(F.col("price"), F.col("member_count")))
        .withColumn("member", F.explode_outer("members"))
        .select(
            F.trim("member").alias("debtor"),
            "creditor",
            "date",
            "member_count",
            "share",
        )
        .filter(is_non_empty("debtor") & (F.col("debtor") != F.col("creditor")))
    )


def unpivot_shares_by_user(shares: DataFrame) -> DataFrame:
    """Unpivot each share into two rows keyed by ``username``: the creditor's (``lends`` is true) and the debtor's."""
    sides = as_rows(
        [
            dict(username=F.col("creditor"), lends=True),
            dict(username=F.col("debtor"), lends=False),
        ]
    )
    return shares.select("*", sides)


def lent_and_borrowed_aggs() -> list[Column]:
    """Return the ``lent`` and ``borrowed`` aggregates for the output of :func:`unpivot_shares_by_user`."""
    return [
        money.sum_or_zero(F.when(F.col("lends"), F.col("share"))).alias("lent"),
        money.sum_or_zero(F.when(~F.col("lends"), F.col("share"))).alias("borrowed"),
    ]


def compute_net_positions(shares: DataFrame) -> DataFrame:
    """Return each user's total lent, total borrowed and net balance. Net balances sum to zero."""
    return (
        unpivot_shares_by_user(shares)
        .groupBy("username")
        .agg(*lent_and_borrowed_aggs())
        .withColumn("net_balance", (F.col("lent") - F.col("borrowed")).cast(TOTAL_TYPE))
        .withColumn("is_creditor", F.col("net_balance") > 0)
    )


def normalize_pairs(shares: DataFrame) -> DataFrame:
    """Key each share by its sorted user pair, with ``owed`` positive when ``first`` owes ``second``.

    Both directions of a debt get the same grouping key, so they can be netted without a join.
    """
    debtor = F.col("debtor")
    creditor = F.col("creditor")
    share = F.col("share")
    return shares.select(
        F.least(debtor, creditor).alias("first"),
        F.greatest(debtor, creditor).alias("second"),
        "date",
        F.when(debtor < creditor, share).otherwise(-share).alias("owed"),
    )


def with_direction(pairs: DataFrame, balance_col: str) -> DataFrame:
    """Replace the :func:`normalize_pairs` keys with ``debtor`` and ``creditor``, based on the sign of ``balance_col``."""
    first_owes = F.col(balance_col) > 0
    return pairs.select(
        F.when(first_owes, F.col("first")).otherwise(F.col("second")).alias("debtor"),
        F.when(first_owes, F.col("second")).otherwise(F.col("first")).alias("creditor"),
        *(name for name in pairs.columns if name not in PAIR_KEYS),
    )


def compute_net_debts(shares: DataFrame) -> DataFrame:
    """Return one row per user pair in ``shares``, with the net amount owed (possibly zero) as ``share``."""
    balances = (
        normalize_pairs(shares)
        .groupBy(*PAIR_KEYS)
        .agg(money.total("owed").alias("share"))
    )
    return with_direction(balances, "share").withColumn("share", F.abs("share"))


def explode_members(spark: SparkSession, source: str) -> DataFrame:
    """Explode each expense into one share per debtor, producing the edges of the debt graph.

    The price is divided by the length of the member list and rounded to cents. The payer and blank names
    count toward that length but owe nothing, and a member listed twice owes two shares. Unlike the ledger,
    this includes all cleaned expenses, whether or not they have a match in the activity log.
    """
    return compute_member_shares(Silver(spark, source).entries)


def user_debt_positions(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's overall net balance from the shares they lent and borrowed.

    Returns one row per username that has lent or borrowed, with or without an account. Net balances sum to
    exactly zero.
    """
    return compute_net_positions(explode_members(spark, source))
