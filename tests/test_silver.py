"""Tests for the silver tables, calendar dimension and wide table, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tallyhouse.catalog import (
    BRONZE_ACTIVITIES,
    BRONZE_ENTRIES,
    BRONZE_USERS,
    SILVER_ACTIVITIES,
)
from tallyhouse.silver.calendar import build_calendar
from tallyhouse.silver.tables import (
    Silver,
    silver_activities,
    silver_entries,
    silver_users,
)
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    make_activity,
    assert_matches_reference_sql,
    creation_of,
    make_entry,
    collect_rows,
    make_user,
)

EARLIEST_ACTIVITY = make_activity(date="1/9/24")


@pytest.fixture
def wide_of(spark, source):
    def build_wide_rows(entries, activities, *columns, users=()):
        source.add(BRONZE_ENTRIES, entries)
        source.add(BRONZE_ACTIVITIES, activities)
        source.add(BRONZE_USERS, users)
        return collect_rows(Silver(spark, source).wide, *columns)

    return build_wide_rows


def test_calendar_matches_reference_sql(spark, source):
    assert_matches_reference_sql(build_calendar(spark), "calendar_dim", source)


def test_calendar_handles_century_leap_years_and_rejects_oversized_range(spark):
    is_leap_by_year = dict(
        build_calendar(spark, date(2000, 1, 1), date(2100, 1, 1))
        .select("year", "is_leap_year")
        .collect()
    )
    assert (
        is_leap_by_year[2000],
        is_leap_by_year[2024],
        is_leap_by_year[2025],
        is_leap_by_year[2100],
    ) == (True, True, False, False)
    with pytest.raises(ValueError):
        build_calendar(spark, date(1000, 1, 1), date(3000, 1, 1))


def test_blank_and_null_flags_parse_differently_for_users_and_expenses(spark, source):
    flags = {"blank": "", "missing": None, "set": "True"}
    source.add(
        BRONZE_USERS, [make_user(name, admin=flag) for name, flag in flags.items()]
    )
    source.add(
        BRONZE_ENTRIES,
        [make_entry(name, owed_all=flag) for name, flag in flags.items()],
    )
    users_df = silver_users(spark, source)
    entries_df = silver_entries(spark, source)
    assert dict(collect_rows(users_df, "username", "admin")) == dict(
        blank=False, missing=None, set=True
    )
    assert dict(collect_rows(entries_df, "paid_by", "owed_all")) == dict(
        blank=None, missing=False, set=True
    )


def test_activity_deduplication_keeps_audit_columns_from_earliest_load(
    spark, source, target
):
    earlier_load = dict(created_at=datetime(2025, 1, 1), created_by="zed")
    source.add(
        BRONZE_ACTIVITIES,
        [make_activity(time="3:05 PM"), make_activity(time="03:05 pm", **earlier_load)],
    )
    silver_activities(spark, source, target)
    stored_df = Warehouse(spark, target).read(SILVER_ACTIVITIES, audit=True)
    assert collect_rows(stored_df, "activity_created_at", "created_by") == [
        (datetime(2024, 10, 4, 15, 5), "zed")
    ]


def test_stored_silver_tables_are_preferred_to_bronze(spark, source):
    source.add(BRONZE_USERS, [make_user("ann")])
    silver_users(spark, source, source)
    source.add(BRONZE_USERS, [make_user("bob")])
    assert collect_rows(Silver(spark, source).users, "username") == [("ann",)]


def test_expense_requires_activity_matching_its_latest_action(wide_of):
    logged = make_entry(items=" Rice")
    unlogged = make_entry(items="tea")
    time_mismatch = make_entry(items="jam")
    edited = make_entry(items="bus", updated_at="9:00 AM - 5/10/24")
    edit_not_logged = make_entry(items="oil", updated_at="9:00 AM - 5/10/24")
    activities = [creation_of(entry) for entry in (logged, edited, edit_not_logged)]
    activities.append(make_activity(text="created entry for jam", time="3:06 PM"))
    activities.append(
        make_activity(text="UPDATED it for BUS", date="5/10/24", time="9:00 AM")
    )
    assert wide_of(
        [logged, unlogged, time_mismatch, edited, edit_not_logged],
        activities,
        "items",
        "activity",
    ) == [
        (" Rice", "created entry for  Rice"),
        ("bus", "UPDATED it for BUS"),
    ]


def test_expense_predating_activity_log_is_kept_and_appears_twice_if_edited_later(
    wide_of,
):
    unedited = make_entry(items="tea", date="1/7/24")
    edited = make_entry(date="1/7/24", updated_at="3:05 PM - 4/10/24")
    assert wide_of(
        [unedited, edited],
        [EARLIEST_ACTIVITY, make_activity(text="updated entry for rice")],
        "items",
        "activity",
    ) == [
        ("rice", None),
        ("rice", "updated entry for rice"),
        ("tea", None),
    ]


def test_activity_text_without_for_delimiter_matches_from_fourth_character(wide_of):
    pre_log_entry = make_entry(
        items="Ged in", date="1/7/24", entry_created_at="3:05 PM - 4/10/24"
    )
    activities = [
        EARLIEST_ACTIVITY,
        make_activity(text="logged in"),
        make_activity(text="logged out"),
        make_activity(text="created it"),
    ]
    assert wide_of(
        [pre_log_entry, make_entry(items="ated it")], activities, "activity"
    ) == [("created it",), ("logged in",)]


def test_empty_activity_log_defaults_to_september_start_date(wide_of):
    assert wide_of(
        [make_entry(date="31/8/24"), make_entry(date="1/9/24")], [], "date"
    ) == [(date(2024, 8, 31),)]


def test_removes_duplicates_unless_unselected_column_differs(wide_of):
    expense = make_entry()
    duplicates = [expense, expense, expense | dict(entry_created_by="bob")]
    assert wide_of(
        duplicates, [creation_of(expense)] * 3, "username", users=[make_user("ann")] * 2
    ) == [("ann",), ("ann",)]


def test_unknown_payers_and_dates_outside_calendar_get_nulls(wide_of):
    pre_log_entries = [
        make_entry("ann", date="1/1/23"),
        make_entry("ANN", date="6/1/24"),
        make_entry(None, date="6/1/24"),
    ]
    rows = wide_of(
        pre_log_entries,
        [],
        "paid_by",
        "admin",
        "day_name",
        users=[make_user("ann"), make_user(None)],
    )
    assert rows == [
        (None, None, "Saturday"),
        ("ANN", None, "Saturday"),
        ("ann", False, None),
    ]
