"""Parse the app's date, timestamp, price and boolean strings. Invalid input returns null.

Input is validated with a regex before conversion. This keeps parsing independent of ANSI mode
and avoids the overhead of exceptions on malformed rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.catalog import PRICE, TIMESTAMP_NTZ
from tallyhouse.functions.text import normalize_text, is_full_match

# Accepted boolean strings.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# The app's timestamp formats and the base century for its two-digit years.
TIMESTAMP_FORMAT = "h:mm a - d/M/yy"
SIGNUP_FORMAT = "d/M/yy h:mm a"
CENTURY = 2000

_VALID_DATE = (
    r"(?:(?:0?[1-9]|1\d|2[0-8])/(?:0?[1-9]|1[0-2])/\d\d"  # days 1-28 of any month
    r"|(?:29|30)/(?:0?[13-9]|1[0-2])/\d\d"  # days 29-30, except in February
    r"|31/(?:0?[13578]|1[02])/\d\d"  # 31-day months
    r"|29/0?2/(?:[02468][048]|[13579][26]))"  # leap years
)
_TIME_OF_DAY = r"(?:0?[1-9]|1[0-2]):[0-5]\d"
_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf" *{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})? *"
# Zero with any exponent, or any number with a huge negative exponent. Spark rejects these or casts them slowly.
_ZERO_OR_UNDERFLOW = rf" *(?=[^1-9]*[eE]|.*[eE]-0*[1-9]\d{{4}}){_DIGITS}[eE][+-]?\d+ *"


def parse_day(text: Column) -> Column:
    """Parse a day-first date such as ``4/7/24`` (4 July 2024)."""
    day = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    date = F.make_date(year.cast("int") + CENTURY, month.cast("int"), day.cast("int"))
    return _parse_if_matches(text, _VALID_DATE, date, "date")


def parse_stamp(text: Column) -> Column:
    """``3:05 PM - 4/7/24``, with AM or PM in any case."""
    return _parse_if_matches(
        text,
        f"{_TIME_OF_DAY} [AaPp][Mm] - {_VALID_DATE}",
        F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT)),
    )


def parse_signup_time(text: Column) -> Column:
    """``4/7/24 3:05 PM``, with AM or PM in any case."""
    return _parse_if_matches(
        text,
        f"{_VALID_DATE} {_TIME_OF_DAY} [AaPp][Mm]",
        F.to_timestamp_ntz(text, F.lit(SIGNUP_FORMAT)),
    )


def parse_edit_time(text: Column) -> Column:
    """Parse an edit timestamp with uppercase AM/PM. Date-only values from older clients default to midnight."""
    timestamp_text = F.when(text.contains(":"), text).otherwise(
        F.concat(F.lit("12:00 AM - "), text)
    )
    return _parse_if_matches(
        text,
        f"(?:{_TIME_OF_DAY} [AP]M - )?{_VALID_DATE}",
        F.to_timestamp_ntz(timestamp_text, F.lit(TIMESTAMP_FORMAT)),
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to cents. Returns null if it exceeds eight integer digits."""
    number = F.when(is_full_match(text, _NUMBER), text.try_cast(PRICE))
    return F.coalesce(
        number, F.when(is_full_match(text, _ZERO_OR_UNDERFLOW), F.lit(0).cast(PRICE))
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean string, ignoring case and surrounding spaces."""
    normalized = normalize_text(text)
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def _parse_if_matches(
    text: Column, pattern: str, value: Column, data_type: str = TIMESTAMP_NTZ
) -> Column:
    # The coalesce fallback is never used. It lets the optimizer reduce a null check to just the regex match.
    return F.when(
        is_full_match(text, pattern),
        F.coalesce(value, F.lit(str(CENTURY)).cast(data_type)),
    )
