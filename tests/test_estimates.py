"""Check that approximate reports match exact results within their documented error bounds."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.insights.audience import (
    TRAILING_DAYS,
    approx_active_users,
    estimate_rolling_active_users,
)
from tallyhouse.insights.items import approx_frequent_items
from tallyhouse.insights.totals import QUANTILES, approx_price_quantiles
from tests.support import run_reference_sql


@pytest.fixture(params=["sf0.1", "dirty"])
def folder(request, data_dir, dirty) -> str:
    return dirty if request.param == "dirty" else str(data_dir / request.param)


def test_active_users(spark, folder):
    exact = {
        row["date"]: row
        for row in run_reference_sql("exact_active_users", folder).to_pylist()
    }
    estimates = approx_active_users(spark, folder).collect()
    assert sorted(row.date for row in estimates) == sorted(exact)
    for row in estimates:
        for column in TRAILING_DAYS:
            assert row[column] == pytest.approx(
                exact[row.date][column], rel=0.05, abs=2
            )


def test_active_users_when_cardinality_exceeds_sketch_size(spark):
    activities_df = spark.range(600_000).select(
        F.col("id").cast("string").alias("username"),
        F.expr("make_timestamp_ntz(2025, 1, 1 + int(id % 3), 0, 0, 0)").alias(
            "activity_created_at"
        ),
    )
    last_day = estimate_rolling_active_users(activities_df).orderBy("date").tail(1)[0]
    assert last_day[1:] == pytest.approx((200_000, 600_000, 600_000), rel=0.03)


def test_price_quantiles(spark, folder):
    prices_by_month = defaultdict(list)
    for row in (
        run_reference_sql("silver_entries", folder)
        .select(["date", "price"])
        .to_pylist()
    ):
        if row["price"] is not None:
            prices_by_month[row["date"] and f"{row['date']:%Y-%m}"].append(row["price"])
    estimates = approx_price_quantiles(spark, folder).collect()
    expected_counts = {month: len(prices) for month, prices in prices_by_month.items()}
    assert {row.year_month: row.entry_count for row in estimates} == expected_counts
    for row in estimates:
        prices = sorted(prices_by_month[row.year_month])
        rank_tolerance = 0.005 * len(prices) + 1
        for column, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(prices, row[column]) + 1
            max_rank = bisect.bisect_right(prices, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(prices)
                <= max_rank + rank_tolerance
            )


def test_frequent_items(spark, folder):
    exact = {
        row["item"]: row["frequency"]
        for row in run_reference_sql("extract_items", folder).to_pylist()
    }
    total = sum(exact.values())
    estimates = dict(approx_frequent_items(spark, folder).collect())
    assert {
        item for item, count in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact[item] >= 0.004 * total
        assert abs(estimate - exact[item]) <= math.ceil(0.001 * total)
