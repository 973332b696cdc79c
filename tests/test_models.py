"""Evaluate models on held-out data and check that it does not leak into training."""

import statistics
from datetime import date, datetime

import numpy as np

from tallyhouse.catalog import BRONZE_ACTIVITIES, BRONZE_ENTRIES, ITEM_LABELS
from tallyhouse.models import categories, churn
from tallyhouse.models.forecast import forecast_user_spend
from tallyhouse.models.prices import estimate_missing_prices
from tallyhouse.models.segments import segment_users
from tallyhouse.models.store import load_model
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    make_activity,
    make_entry,
    make_df,
    collect_rows,
    run_reference_sql,
)


def labels(*rows: tuple) -> list[dict]:
    return [dict(zip(ITEM_LABELS.columns, row)) for row in rows]


def test_classifies_held_out_items_and_saves_reusable_model(spark, sample, target):
    held_out = categories.learn_item_categories(spark, sample, target).collect()
    assert all(row.label_id % 5 == 0 for row in held_out)
    assert (
        statistics.mean(row.category == row.predicted_category for row in held_out)
        >= 0.85
    )
    model = load_model(Warehouse(spark, target), categories.MODEL_NAME)
    new_items_df = make_df(
        spark, "item string", [("rickshaw",), (" RICKSHAW ",), ("2x rickshow",)]
    )
    assert (
        collect_rows(model.transform(new_items_df), "predicted_category")
        == [("transport",)] * 3
    )


def test_held_out_labels_do_not_leak_into_training(spark, source):
    source.add(ITEM_LABELS, labels((5, "bus", "hidden"), (-10, "123", "hidden")))
    source.add(ITEM_LABELS, labels((15, " \t", "hidden"), (20, "bus", None)))
    assert (
        collect_rows(
            categories.learn_item_categories(spark, source), "predicted_category"
        )
        == [("other",)] * 2
    )
    source.add(ITEM_LABELS, labels((1, "rice", "food")))
    assert (
        collect_rows(
            categories.learn_item_categories(spark, source), "predicted_category"
        )
        == [("food",)] * 2
    )


def test_price_estimates_beat_median_baseline_on_held_out_expenses(spark, sample):
    estimates = dict(
        collect_rows(estimate_missing_prices(spark, sample), "items", "estimated_price")
    )
    entries = [
        row
        for row in run_reference_sql("silver_entries", sample).to_pylist()
        if row["items"] is not None
    ]
    unpriced = [row for row in entries if row["price"] is None]
    priced = [row for row in entries if row["price"] is not None]
    valid = [
        row for row in priced if 0 <= row["price"] <= 99999 and row["entry_created_at"]
    ]
    held_out = [row for row in valid if row["entry_created_at"] >= datetime(2025, 9, 1)]
    baseline = statistics.median(
        row["price"] for row in valid if row["entry_created_at"] < datetime(2025, 9, 1)
    )
    assert estimates.keys() == {row["items"] for row in held_out + unpriced}
    median_abs_error = statistics.median(
        abs(estimates[row["items"]] - float(row["price"])) for row in held_out
    )
    assert median_abs_error <= 0.4 * statistics.median(
        float(abs(baseline - row["price"])) for row in held_out
    )


def test_estimates_any_item_text_using_only_valid_training_prices(spark, source):
    unpriced = [
        make_entry(items=items, price="")
        for items in ("rice", "rice", "Rice & rice", "", "never seen", None)
    ]
    source.add(
        BRONZE_ENTRIES,
        [
            *unpriced,
            make_entry(price="5000", date="1/9/25"),
            make_entry(price="-5"),
            make_entry(price="100000"),
        ],
    )
    assert set(
        collect_rows(estimate_missing_prices(spark, source), "estimated_price")
    ) == {(0.0,)}
    source.add(BRONZE_ENTRIES, [make_entry(price="40")])
    assert collect_rows(estimate_missing_prices(spark, source)) == [
        ("", 1, 40.0),
        ("Rice & rice", 1, 80.0),
        ("never seen", 1, 40.0),
        ("rice", 2, 40.0),
    ]


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero(spark, source):
    rising_expenses = [
        make_entry("ann", price=str(10 * month), date=f"28/{month}/24")
        for month in range(1, 13)
    ]
    source.add(
        BRONZE_ENTRIES,
        [
            *rising_expenses,
            make_entry("ann", date="1/1/25"),
            make_entry("bob", price="143", date="1/1/24"),
        ],
    )
    forecasts_df = forecast_user_spend(spark, source, date(2025, 1, 1))
    assert collect_rows(forecasts_df) == [
        ("ann", 12, 10.0, 130.0),
        ("bob", 1, -5.5, 0.0),
    ]


def test_churned_users_score_higher_and_model_is_saved(spark, sample, target):
    scores = churn.predict_user_churn(spark, sample, target).collect()
    timeline = run_reference_sql("user_timeline", sample).to_pylist()
    user_months = {(row["username"], f"{row['month_start']:%Y-%m}") for row in timeline}
    observed_users = {
        name for name, month in user_months if "2025-07" <= month <= "2025-09"
    }
    retained_users = {
        name for name, month in user_months if "2025-10" <= month <= "2025-11"
    }
    assert {row.username: row.churned for row in scores} == {
        name: name not in retained_users for name in observed_users
    }
    churned_scores, retained_scores = (
        np.array([row.churn_score for row in scores if row.churned is label])
        for label in (True, False)
    )
    assert np.mean(churned_scores[:, None] > retained_scores) >= 0.85
    assert load_model(Warehouse(spark, target), churn.MODEL_NAME).stages[
        -1
    ].numFeatures == len(churn.FEATURES)


def test_churn_score_is_constant_without_both_classes_in_training_data(spark, source):
    source.add(BRONZE_ACTIVITIES, [make_activity("new", date="30/9/25")])
    assert collect_rows(churn.predict_user_churn(spark, source), "churn_score") == [
        (0.5,)
    ]
    source.add(BRONZE_ACTIVITIES, [make_activity("idle", date="1/7/25")])
    assert collect_rows(churn.predict_user_churn(spark, source), "churn_score") == [
        (1.0,),
        (1.0,),
    ]


def test_churn_scores_ignore_activity_after_cutoff(spark, source):
    boundary_activity = make_activity("recent", date="30/9/25", time="11:59 PM")
    source.add(
        BRONZE_ACTIVITIES,
        [
            make_activity("idle", date="1/7/25"),
            make_activity("recent", date="31/7/25"),
            boundary_activity,
        ],
    )
    scores_before = dict(
        collect_rows(churn.predict_user_churn(spark, source), "username", "churn_score")
    )
    assert 1 >= scores_before["idle"] > scores_before["recent"] >= 0
    source.add(
        BRONZE_ACTIVITIES,
        [
            make_activity(name, date="1/10/25", time="12:00 AM")
            for name in ("idle", "new")
        ],
    )
    assert collect_rows(churn.predict_user_churn(spark, source)) == [
        ("idle", False, scores_before["idle"]),
        ("recent", True, scores_before["recent"]),
    ]


def test_segments_explain_most_of_the_variance(spark, sample):
    users_pdf = (
        segment_users(spark, sample).toPandas().set_index("username").sort_index()
    )
    activities_pdf = (
        run_reference_sql("activity_kinds", sample).to_pandas().query("username != ''")
    )
    flags_by_user = (
        activities_pdf[["is_visit", "is_creation", "is_modification"]]
        .eq(True)
        .groupby(activities_pdf.username)
    )
    features = users_pdf.drop(columns="segment")
    np.testing.assert_allclose(
        features, flags_by_user.mean()[flags_by_user.size() >= 10]
    )
    within_cluster_sse = (
        ((features - features.groupby(users_pdf.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.25 * ((features - features.mean()) ** 2).sum().sum()
    assert list(
        users_pdf.groupby("segment")
        .visit_share.mean()
        .sort_values(ascending=False)
        .index
    ) == [0, 1, 2]


def test_users_with_identical_features_share_segment_on_small_input(spark, source):
    counts = {"ann": 10, "bob": 20, "rare": 9, "": 10}
    visits = [
        make_activity(name, f"opened page {page}")
        for name, count in counts.items()
        for page in range(count)
    ]
    source.add(BRONZE_ACTIVITIES, visits)
    assert collect_rows(segment_users(spark, source)) == [
        ("ann", 1.0, 0.0, 0.0, 0),
        ("bob", 1.0, 0.0, 0.0, 0),
    ]
    source.add(
        BRONZE_ACTIVITIES,
        [make_activity("cy", f"created entry {i}") for i in range(10)],
    )
    assert collect_rows(segment_users(spark, source), "username", "segment") == [
        ("ann", 0),
        ("bob", 0),
        ("cy", 1),
    ]
