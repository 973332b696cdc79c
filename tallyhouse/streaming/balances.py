"""Maintain user balances incrementally from the expense change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import ENTRY_CHANGES, USER_BALANCES
from tallyhouse.changes.merge import EntryStore, IncrementalAggregate
from tallyhouse.functions import money
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.reshape import as_rows
from tallyhouse.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob


def _build_postings(entries: DataFrame) -> DataFrame:
    """Build two postings per expense share: a credit for the payer and a debit for the member."""
    payer = F.col("paid_by")
    member = F.col("member")
    share = F.col("share")
    return (
        entries.filter(is_non_empty("paid_by") & F.col("price").isNotNull())
        .withColumn(
            "share",
            money.split_evenly(F.col("price"), F.array_size("owed_by")) * F.col("sign"),
        )
        .withColumn("member", F.explode("owed_by"))
        .filter(is_non_empty("member") & (member != payer))
        .select(
            as_rows(
                [
                    dict(username=payer, net_balance=share),
                    dict(username=member, net_balance=-share),
                ]
            )
        )
    )


BALANCES = IncrementalAggregate(USER_BALANCES, ["username"], _build_postings)


def stream_user_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Update user balances incrementally, reversing the postings of edited or deleted expenses.

    Returns each user with a non-zero net balance (credits minus debits), based on the latest version of
    every expense. Late and duplicate change events are handled safely, and the balances sum to zero.
    """
    job = StreamJob(spark, USER_BALANCES.name, source, target, schedule)
    store = EntryStore(job.target, BALANCES)
    job.for_each_batch(
        job.read(ENTRY_CHANGES), lambda changes, _batch_id: store.apply(changes)
    )
    return store.totals()
