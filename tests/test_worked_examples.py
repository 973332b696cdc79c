"""Edge-case tests for each job, using small synthetic tables and hand-calculated expected results."""

from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest

from tallyhouse import catalog
from tallyhouse.jobs import JOBS
from tests.support import (
    make_activity,
    make_change,
    creation_of,
    documents,
    make_entry,
    collect_rows,
    make_user,
)

TIMESTAMP = datetime(2024, 10, 4, 15, 5)
KEYWORD_RULES = [
    dict(rule_id=1, keyword="rice", category="groceries"),
    dict(rule_id=2, keyword="bus", category="transport"),
]


@pytest.fixture
def run(spark, source):
    """Return a helper that runs a job on the given rows. Each ``logged`` entry also gets a creation activity."""

    def run_job(
        job_name: str,
        *,
        users=(),
        entries=(),
        logged=(),
        activities=(),
        changes=(),
        bodies=(),
    ) -> list[tuple]:
        source.add(catalog.BRONZE_USERS, users)
        source.add(catalog.BRONZE_ENTRIES, [*entries, *logged])
        source.add(catalog.BRONZE_ACTIVITIES, [*activities, *map(creation_of, logged)])
        source.add(catalog.ENTRY_CHANGES, changes)
        source.add(catalog.SOURCE_DOCS, documents("entries", *bodies))
        source.add(catalog.CATEGORY_RULES, KEYWORD_RULES)
        return collect_rows(JOBS[job_name](spark, source))

    return run_job


def format_source_date(day: date) -> str:
    return f"{day.day}/{day.month}/{day:%y}"


def test_invalid_user_references(run):
    expense = make_entry("ANN ", owed_by="[ann, guest,guest , ]", entry_created_by="")
    users = [make_user("ann"), make_user("Ann"), make_user("Ann")]
    activities = [make_activity("gone")] * 2 + [make_activity(None)]
    assert run(
        "invalid_user_references",
        users=users,
        entries=[expense] * 2,
        activities=activities,
    ) == [
        ("activity", "gone", 1, None),
        ("owed_by", "guest", 4, None),
        ("paid_by", "ANN ", 2, "Ann"),
    ]


def test_timestamp_consistency(run):
    users = [
        make_user("ann", user_created_at=time)
        for time in ("4/10/24 3:05 PM", "5/10/24 9:00 AM", None)
    ]
    expenses = [
        make_entry(updated_at="3:05 PM - 4/10/24"),
        make_entry(updated_at="4/10/24"),
        make_entry("guest"),
    ]
    expenses += [
        make_entry(date="5/10/24", entry_created_at="3:04 PM - 4/10/24"),
        make_entry(entry_created_at=""),
    ]
    activities = [
        make_activity(),
        make_activity(activity_created_at="12:00 AM - 5/10/24"),
        make_activity(activity_created_at=None),
    ]
    assert run(
        "timestamp_consistency", users=users, entries=expenses, activities=activities
    ) == [
        ("activity_day_mismatch", 2, 1),
        ("created_before_signup", 3, 1),
        ("dated_after_created", 4, 1),
        ("updated_before_created", 2, 1),
    ]


def test_entry_log_reconciliation(run):
    backdated = make_entry(
        items="jam", price="1", date="3/10/24", entry_created_at="3:05 PM - 4/10/24"
    )
    unlogged = [
        make_entry(items="tea", price="2", date="3/10/24"),
        make_entry(items="tea", price="x"),
        make_entry(date=""),
    ]
    assert run(
        "entry_log_reconciliation",
        logged=[make_entry(), make_entry(), backdated],
        entries=unlogged,
    ) == [
        (None, "dropped", 1, "90.00"),
        ("2024-10", "both", 1, "1.00"),
        ("2024-10", "dropped", 1, None),
        ("2024-10", "early", 1, "2.00"),
        ("2024-10", "logged", 2, "180.00"),
    ]


def test_orphan_activities(run):
    messages = [
        "created entry for RICE ",
        "created entry for tea",
        "created entry for Tea",
        "created entry for jam",
    ]
    activities = [
        make_activity(text=text)
        for text in [
            *messages,
            "Created entry for oil",
            "created it",
            "deleted entry for tea",
        ]
    ]
    activities += [
        make_activity(text="deleted entry for jam", time="3:04 PM"),
        make_activity("bob", "deleted entry for jam"),
    ]
    assert run("orphan_activities", entries=[make_entry()], activities=activities) == [
        ("ann", TIMESTAMP, "jam", False),
        ("ann", TIMESTAMP, "tea", True),
    ]


def test_parse_failure_profile(run):
    profile = run(
        "parse_failure_profile",
        entries=[make_entry(price=text) for text in (None, "", " ", "1,250", "5", "5")],
    )
    assert len(profile) == 9
    assert ("bronze_entries", "price", 1, 1, 2, 2) in profile
    assert ("bronze_entries", "updated_at", 0, 6, 0, 0) in profile
    assert ("bronze_users", "admin", 0, 0, 0, 0) in profile


def test_declared_width_check(run):
    widths = run(
        "declared_width_check",
        users=[
            make_user("🙂" * 25),
            make_user("x" * 25 + " ", admin="False"),
            make_user(None),
        ],
    )
    assert len(widths) == 18
    assert ("bronze_users", "username", 25, 26, 1) in widths
    assert ("bronze_users", "admin", 5, 5, 0) in widths
    assert ("bronze_entries", "notes", 250, None, 0) in widths


def test_monthly_active_users(run):
    active_days = dict(
        ann=["31/12/24", "1/1/25", "2/1/25"], bob=["1/12/24", "1/3/25"], cy=["31/1/25"]
    )
    activities = [
        make_activity(name, date=day)
        for name in active_days
        for day in active_days[name]
    ] + [make_activity("", date="1/2/25")]
    assert run("monthly_active_users", activities=activities) == [
        ("2024-12", 2, 2, 0, None),
        ("2025-01", 2, 1, 1, 0.5),
        ("2025-03", 1, 0, 0, None),
    ]


def test_cohort_retention(run):
    users = [
        make_user("ann"),
        make_user("ann", user_created_at="1/8/24 9:00 AM"),
        make_user("bob"),
        make_user("cy", user_created_at=""),
    ]
    activities = [
        make_activity(date=day) for day in ("31/5/24", "30/6/24", "1/1/25", "2/1/25")
    ]
    activities += [make_activity("bob", date="5/1/25"), make_activity("cy")]
    assert run("cohort_retention", users=users, activities=activities) == [
        ("2024-06", 0, 2, 1, 0.5),
        ("2024-06", 7, 2, 2, 1.0),
    ]


def test_admin_vs_regular(run):
    users = [make_user("ann"), make_user("ann", admin="True"), make_user("bob")]
    activities = [
        make_activity(text="updated it"),
        make_activity("Ann"),
        make_activity(""),
    ]
    expenses = [make_entry("guest", price="x"), make_entry(None)]
    assert run(
        "admin_vs_regular",
        users=users,
        logged=[make_entry()] * 2,
        entries=expenses,
        activities=activities,
    ) == [
        ("admin", 1, 2, 1, 1, 2, "180.00"),
        ("regular", 1, 0, 0, 0, 0, "0.00"),
        ("unregistered", 2, 1, 0, 0, 1, "0.00"),
    ]


def test_activity_peaks(run):
    users_by_day = {
        "1/10/24": ["ann", "bob"],
        "2/10/24": [None, ""],
        "3/10/24": ["ann", "ann"],
        "1/1/40": ["ann"],
    }
    assert run(
        "activity_peaks",
        activities=[
            make_activity(name, date=day)
            for day in users_by_day
            for name in users_by_day[day]
        ],
    ) == [
        (date(2024, 10, 1), 2, 2, 1),
        (date(2024, 10, 2), 2, 0, 1),
        (date(2024, 10, 3), 1, 1, 3),
    ]


def test_activity_heatmap(run):
    activities = [
        make_activity(date="6/10/24", time="12:00 AM"),
        make_activity("", "created it", "13/10/24", "12:59 AM"),
    ]
    cells = run(
        "activity_heatmap",
        activities=[
            *activities,
            make_activity(time="11:59 PM"),
            make_activity(activity_created_at=None),
        ],
    )
    assert len(cells) == 168
    assert [cell for cell in cells if cell[3]] == [
        (1, 0, True, 2, 1, 1),
        (6, 23, False, 1, 0, 1),
    ]


def test_spend_rollup(run):
    expenses = [
        make_entry(price="10", date="30/9/24"),
        make_entry(price="5", date="5/10/24"),
        make_entry("guest", price=""),
    ]
    assert run(
        "spend_rollup",
        users=[make_user("ann")],
        logged=[*expenses, make_entry(date="1/1/40")],
    ) == [
        ("all", "all", 3, 1, "15.00", "5.00"),
        ("month", "2024-09", 1, 1, "10.00", "0.00"),
        ("month", "2024-10", 2, 1, "5.00", "5.00"),
        ("quarter", "2024-Q3", 1, 1, "10.00", "0.00"),
        ("quarter", "2024-Q4", 2, 1, "5.00", "5.00"),
        ("year", "2024", 3, 1, "15.00", "5.00"),
    ]


def test_rolling_user_spend(run):
    prices = [
        ("1/1/25", "1"),
        ("1/1/25", "1"),
        ("30/1/25", "10"),
        ("31/1/25", "-100"),
        ("1/2/25", ""),
    ]
    assert run(
        "rolling_user_spend",
        entries=[make_entry(date=day, price=price) for day, price in prices],
    ) == [
        ("ann", date(2025, 1, 1), "2.00", "2.00", "2.00"),
        ("ann", date(2025, 1, 30), "10.00", "12.00", "12.00"),
        ("ann", date(2025, 1, 31), "-100.00", "-90.00", "-88.00"),
    ]


def test_spending_spikes(run):
    months = ["1/11/24", "1/12/24", "1/1/25", "1/2/25"]
    spend_by_user = dict(
        twice=[5, 10, 15, 20],
        more=[5, 10, 15, 20.01],
        gap=[5, None, 15, 99],
        refunds=[5, -10, 5, 99],
    )
    expenses = [
        make_entry(name, price=str(price), date=day)
        for name in spend_by_user
        for day, price in zip(months, spend_by_user[name])
    ]
    assert run("spending_spikes", entries=expenses) == [
        ("more", "2025-02", "20.01", "30.00", pytest.approx(2.001))
    ]


def test_sharing_breadth(run):
    expenses = [make_entry(owed_by="[bob]"), make_entry(owed_by="[ann]", price="10")]
    expenses += [make_entry(owed_by="[bob, Bob, bob , ]", price="")]
    assert run(
        "sharing_breadth", logged=[*expenses, make_entry(owed_by=None, owed_all="True")]
    ) == [
        ("all-shared", 1, 1.0, 1, "90.00"),
        ("one-on-one-shared", 2, 1.5, 2, "100.00"),
        ("semi-shared", 1, 3.0, 3, None),
    ]


def test_recurring_expenses(run):
    gaps = {
        "rent": [25, 35, 30],
        "too soon": [25, 24, 30],
        "too late": [25, 36, 30],
        "resumed": [36, 25, 25, 25],
    }
    days = {
        label: accumulate(map(timedelta, gaps[label]), initial=date(2025, 1, 1))
        for label in gaps
    }
    expenses = [
        make_entry(items=label, price="10", date=format_source_date(day))
        for label in gaps
        for day in days[label]
    ]
    assert run(
        "recurring_expenses",
        entries=[*expenses, make_entry(items=" RENT", price="1", date="1/1/25")],
    ) == [
        ("ann", "rent", date(2025, 1, 1), date(2025, 4, 1), 4, "41.00"),
        ("ann", "resumed", date(2025, 2, 6), date(2025, 4, 22), 4, "40.00"),
    ]


def test_price_outliers(run):
    prices = dict(
        tea=[4.99, 9, 9, 10, 11, 11, 15],
        jam=[1, 2, 3, 4, 5, 99],
        few=[1, 2, 3, 99],
        same=[5, 5, 5, 5, 99],
    )
    expenses = [
        make_entry(items=label, price=str(price))
        for label in prices
        for price in prices[label]
    ]
    assert run("price_outliers", entries=expenses) == [
        ("jam", "ann", TIMESTAMP.date(), "99.00", "3.5000", "1.5000"),
        ("tea", "ann", TIMESTAMP.date(), "4.99", "10.0000", "1.0000"),
    ]


def test_category_spend(run):
    expenses = [
        make_entry(items="rice, rice & soap", price="100"),
        make_entry(items="bus + rice", price="-0.05"),
    ]
    expenses += [make_entry(price="")]
    assert run("category_spend", entries=expenses) == [
        ("groceries", "rice", 3, "66.63", "22.21"),
        ("other", None, 1, "33.33", "33.33"),
        ("transport", "bus", 1, "-0.03", "-0.03"),
    ]


def test_top_items_per_user(run):
    expenses = [
        make_entry(items="tea, tea, éclair, zest, soap"),
        make_entry(items="Rice", price=""),
        make_entry("", items="jam"),
    ]
    assert run("top_items_per_user", entries=expenses) == [
        ("ann", "groceries", 1, "rice", 1),
        ("ann", "other", 1, "tea", 2),
        ("ann", "other", 2, "soap", 1),
        ("ann", "other", 3, "zest", 1),
    ]


def test_entry_history(run):
    jan_1, jan_3, jan_4 = (datetime(2025, 1, day) for day in (1, 3, 4))
    same_timestamp_change = make_change(2, entry_id=1, price="x") | dict(
        changed_at=jan_1
    )
    changes = [
        make_change(4, 1, "insert", paid_by="bob"),
        make_change(3, 1, "delete"),
        same_timestamp_change,
        make_change(1, 1),
        make_change(1, 1),
    ]
    assert run("entry_history", changes=changes) == [
        (1, 1, 1, jan_1, jan_1, False, "ann", "90.00"),
        (2, 1, 2, jan_1, jan_3, False, "ann", None),
        (4, 1, 3, jan_4, None, True, "bob", "90.00"),
    ]


def test_entry_version_history(run):
    edited_entry = dict(
        items="tea",
        price=" 7.5",
        previous_versions=[dict(price=None), dict(items="te'a", price=0)],
    )
    assert run(
        "entry_version_history",
        bodies=[edited_entry, dict(price=1, previous_versions=[]), '{"price": 1'],
    ) == [
        (1, 1, False, None, None, None),
        (1, 2, False, "te'a", "0.00", None),
        (1, 3, True, "tea", "7.50", "7.50"),
    ]


def test_entry_change_tracking(run):
    expenses = [
        make_entry(updated_at=time)
        for time in ("3:05 PM - 4/10/24", "3:10 PM - 4/10/24", "4/10/24", "")
    ]
    assert run(
        "entry_change_tracking",
        entries=[*expenses, make_entry(entry_created_at=None, updated_at="5/10/24")],
    ) == [
        (None, 1, 1, 1.0, None),
        ("2024-10", 4, 3, 0.75, 2.5),
    ]
