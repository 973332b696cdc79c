"""Edge-case tests for reports, with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.catalog import BRONZE_ACTIVITIES, BRONZE_ENTRIES, ENTRY_CHANGES
from tallyhouse.changes.delivery import change_delivery_report
from tallyhouse.changes.history import spending_restatements
from tallyhouse.debts.costs import user_monthly_cost
from tallyhouse.debts.timeline import debt_aging, reimbursement_cycles
from tallyhouse.insights.baskets import items_bought_together
from tallyhouse.insights.inflation import price_inflation
from tallyhouse.insights.usage import visit_to_entry_delay
from tallyhouse.quality.volumes import daily_volume_check
from tests.support import (
    make_activity,
    assert_matches_reference_sql,
    make_change,
    make_entry,
    collect_rows,
)


def test_missing_day_is_flagged_and_does_not_lower_baseline(spark, source):
    monday_counts = {
        "6/10": 4,
        "13/10": 4,
        "20/10": 4,
        "27/10": 2,
        "3/11": 0,
        "10/11": 1,
        "17/11": 7,
        "24/11": 4,
    }
    activities = [
        make_activity(text=f"opened page {page}", date=f"{day}/25")
        for day in monday_counts
        for page in range(monday_counts[day])
    ]
    source.add(BRONZE_ACTIVITIES, activities)
    source.add(BRONZE_ENTRIES, [make_entry(entry_created_at=None)])
    volumes_df = daily_volume_check(spark, source)
    assert collect_rows(
        volumes_df.filter("status != 'no_history'"), "date", "usual_count", "status"
    ) == [
        (date(2025, 10, 27), 4.0, "ok"),
        (date(2025, 11, 3), 4.0, "missing"),
        (date(2025, 11, 10), 4.0, "low"),
        (date(2025, 11, 17), 3.0, "high"),
        (date(2025, 11, 24), 3.0, "ok"),
    ]
    assert volumes_df.count() == 50
    assert_matches_reference_sql(volumes_df, "daily_volume_check", source)


def test_volume_check_flags_every_outage_day_through_end_of_data(spark, source):
    days = [date(2025, 10, 15) + timedelta(offset) for offset in range(84)]
    active_days = [*days[:28], *days[63:], date(2092, 1, 1)]
    source.add(
        BRONZE_ACTIVITIES,
        [make_activity(date=f"{day.day}/{day.month}/{day:%y}") for day in active_days],
    )
    source.add(BRONZE_ENTRIES, [make_entry(date="30/12/25")])
    volumes_df = daily_volume_check(spark, source)
    statuses = (
        ["no_history"] * 21 + ["ok"] * 7 + ["missing"] * 35 + ["ok"] * 21 + ["future"]
    )
    expected = list(zip([*days, active_days[-1]], statuses))
    assert (
        collect_rows(
            volumes_df.filter("table_name = 'silver_activities'"), "date", "status"
        )
        == expected
    )
    assert collect_rows(volumes_df.filter("table_name = 'silver_entries'"), "date")[
        -1
    ] == (
        date(2026, 1, 6),
    )


def test_out_of_order_changes_are_detected_per_expense(spark, source):
    late_arrival = dict(received_at=datetime(2025, 1, 4))
    out_of_order = make_change(1, entry_id=1) | late_arrival
    late_in_order = make_change(2, entry_id=2) | late_arrival
    source.add(
        ENTRY_CHANGES,
        [out_of_order, out_of_order, late_in_order, make_change(3, entry_id=1)],
    )
    assert collect_rows(change_delivery_report(spark, source)) == [
        (date(2025, 1, 3), 1, 0, 0, 0, 0),
        (date(2025, 1, 4), 2, 1, 2, 1, 3 * 24 * 60),
    ]


def test_month_is_restated_by_changes_at_or_after_month_close(spark, source):
    at_month_close = dict(changed_at=datetime(2025, 2, 1))
    january_changes = [
        make_change(1, entry_id=1, price="7"),
        make_change(2, entry_id=1, price="10"),
        make_change(3, entry_id=2),
    ]
    backdated = make_change(4, 3, price="5")
    deleted = make_change(5, 2, "delete")
    moved = make_change(6, 1, date="1/2/25")
    source.add(
        ENTRY_CHANGES,
        january_changes
        + [change | at_month_close for change in (backdated, deleted, moved)],
    )
    assert collect_rows(spending_restatements(spark, source)) == [
        ("2025-01", 2, "100.00", 1, "5.00", "-95.00"),
        ("2025-02", 1, "90.00", 1, "90.00", "0.00"),
    ]


def test_rounding_remainder_and_unshared_cost_are_allocated_to_payer(spark, source):
    source.add(
        BRONZE_ENTRIES,
        [
            make_entry(price="100", owed_by="[ann, bob, cy]"),
            make_entry("bob", price="8", owed_by=None),
        ],
    )
    assert collect_rows(
        user_monthly_cost(spark, source), "username", "paid", "cost"
    ) == [
        ("ann", "100.00", "33.34"),
        ("bob", "8.00", "41.33"),
        ("cy", "0.00", "33.33"),
    ]


def test_inflation_ignores_price_outliers_and_new_items(spark, source):
    september = [make_entry(price="10", date="1/9/24")] * 3
    october = [
        make_entry(items=" Rice", price=price)
        for price in ("11", "11", "11", "1100", "-11")
    ]
    source.add(
        BRONZE_ENTRIES,
        september + october + [make_entry(items="rent", price="9000")] * 3,
    )
    assert collect_rows(price_inflation(spark, source)) == [
        ("2024-10", 1, 3, pytest.approx(0.1))
    ]


def test_offsetting_debt_settles_oldest_share_first_and_can_reverse_balance(
    spark, source
):
    loans = [
        make_entry("ann", price="10", owed_by="[bob]", date=day)
        for day in ("1/1/25", "1/3/25", "1/5/25")
    ]
    repayments = [
        make_entry("bob", price="15", owed_by="[ann]", date="2/5/25"),
        make_entry("bob", price="50", date="1/6/25"),
    ]
    source.add(BRONZE_ENTRIES, loans + repayments)
    assert collect_rows(debt_aging(spark, source, as_of=date(2025, 5, 31))) == [
        ("bob", "ann", "15.00", "10.00", "0.00", "5.00", date(2025, 3, 1))
    ]
    assert collect_rows(reimbursement_cycles(spark, source)) == [
        ("ann", "bob", date(2025, 6, 1), None, "10.00"),
        ("bob", "ann", date(2025, 1, 1), date(2025, 6, 1), "30.00"),
    ]


def test_visit_matches_create_events_in_same_minute_and_months_later(spark, source):
    create_events = [
        make_activity(text="created it", date=day)
        for day in ("3/10/24", "4/10/24", "4/1/25")
    ]
    source.add(
        BRONZE_ACTIVITIES,
        [
            *create_events,
            make_activity(date="4/10/24"),
            make_activity("bob", date="1/10/24"),
        ],
    )
    assert collect_rows(visit_to_entry_delay(spark, source), "delay_minutes") == [
        (None,),
        (0,),
        (92 * 24 * 60,),
    ]


def test_large_basket_is_counted_without_pairing_infrequent_items(spark, source):
    large_basket = ", ".join(f"part {i}" for i in range(30_000)) + ", tea, jam"
    source.add(
        BRONZE_ENTRIES,
        [
            make_entry(items=items)
            for items in (large_basket, "Tea & jam & tea", "jam", "oil", "")
        ],
    )
    assert collect_rows(items_bought_together(spark, source)) == [
        ("jam", "tea", 2, 2 / 3, 4 / 3)
    ]
