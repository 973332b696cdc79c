"""Tests for the column expressions that parse the app's text fields. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.functions.activity import first_word, stated_subject, subject
from tallyhouse.functions.members import list_members, list_pieces
from tallyhouse.session import session_settings
from tests.support import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper that asserts a column function's output for each input, with ANSI mode on and off."""

    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = make_df(
            spark, "text string", [(text,) for text in expected]
        ).repartition(1)
        assert (
            dict(input_df.select("text", column_fn(F.col("text"))).collect())
            == expected
        )

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def expect_nulls_for(*texts: str) -> dict:
    return dict.fromkeys([*texts, "", " ", None])


def test_parse_day_accepts_only_valid_dates(check):
    def date_or_none(day: int, month: int, year: int) -> date | None:
        try:
            return date(2000 + year, month, day)
        except ValueError:
            return None

    date_parts = [
        (day, month, year)
        for day in range(33)
        for month in range(14)
        for year in (0, 24, 25, 99)
    ]
    date_parts += [(29, 2, year) for year in range(100)]
    expected = {
        fmt.format(*parts): date_or_none(*parts)
        for parts in date_parts
        for fmt in ("{}/{}/{:02}", "{:02}/{:02}/{:02}")
    }
    check(
        parsing.parse_day,
        expected
        | expect_nulls_for(
            "4/7/2024", "2024-07-04", " 4/7/24", "4/7/24\n", "4/7/4", "٤/7/24"
        ),
    )


def test_parses_twelve_hour_timestamps(check):
    timestamps = [
        datetime(2025, 3, 9, hour, minute)
        for hour in range(24)
        for minute in (0, 9, 59)
    ]
    valid = {f"{ts:%I:%M %p} - 9/3/25": ts for ts in timestamps}
    valid |= {text.lower().lstrip("0"): ts for text, ts in valid.items()}
    invalid = (
        "13:05 PM - 4/7/24",
        "0:05 AM - 4/7/24",
        "3:5 PM - 4/7/24",
        "3:05\u202fPM - 4/7/24",
    )
    check(
        parsing.parse_stamp,
        valid | expect_nulls_for(*invalid, "3:05 PM - 31/2/24", "4/7/24"),
    )


def test_parse_edit_time_requires_uppercase_am_pm_or_date_only(check):
    valid = {
        "3:05 PM - 4/7/24": datetime(2024, 7, 4, 15, 5),
        "4/7/24": datetime(2024, 7, 4),
    }
    check(
        parsing.parse_edit_time,
        valid | expect_nulls_for("3:05 pm - 4/7/24", "yesterday", "3:05 PM"),
    )


def test_parse_signup_time_expects_date_before_time(check):
    valid = {
        "4/7/24 3:05 pm": datetime(2024, 7, 4, 15, 5),
        "04/07/24 12:00 AM": datetime(2024, 7, 4),
    }
    check(
        parsing.parse_signup_time, valid | expect_nulls_for("4/7/24", "4/7/24  3:05 PM")
    )


def test_parse_price_rounds_half_away_from_zero(check):
    valid = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        " +7 ": "7",
        "1.5E2": "150",
        "5.": "5",
    }
    valid |= {".004": "0", "1e-99": "0"}
    valid |= {
        "99999999.994": "99999999.99",
        "0." + "3" * 60: "0.33",
        "0" * 60 + "1": "1",
        "0e99": "0",
    }
    invalid = expect_nulls_for(
        "1,250", "80+40", "ten", "99999999.995", "1e99", "NaN", ".", "5d", "1 2"
    )
    check(
        parsing.parse_price,
        {text: Decimal(price) for text, price in valid.items()} | invalid,
    )


def test_parses_boolean_flags(check):
    valid = {"True": True, " Y ": True, "1": True, "NO": False, "0": False}
    check(parsing.parse_flag, valid | expect_nulls_for("maybe", "2"))


def test_list_parsing_strips_one_pair_of_brackets(check):
    expected = {
        "[a, b]": ["a", " b"],
        "": [""],
        "[]": [""],
        "[": [""],
        "a,": ["a", ""],
        "[[é]]": ["[é]"],
        None: None,
    }
    check(list_pieces, expected)
    check(list_members, {"[a , a,,\tb]": ["a", "a", "", "\tb"]})


def test_parses_activity_log_messages(check):
    check(
        first_word,
        {"created entry for x": "created", "noSpace": "", " lead": "", None: None},
    )
    check(
        subject,
        {
            "created entry for  Tea for 2 ": "tea for 2",
            "before x": "x",
            "logged in": "ged in",
            "for": "",
        },
    )
    check(
        stated_subject,
        {
            "created entry for  Tea for 2 ": "tea for 2",
            "created before x": None,
            "created for ": "",
        },
    )
