"""Predicates and normalization helpers for names and free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces for comparison."""
    return F.lower(F.trim(text))


def is_non_empty(col_name: str) -> Column:
    """Check that a column is neither null nor ``''``. The text layer uses both for missing values."""
    return F.col(col_name) != ""


def digest(text: Column | str) -> Column:
    """Return the 20-byte SHA-1 digest, so derived rows don't each need a copy of a long string."""
    return F.unhex(F.sha1(text))


def build_alternation_regex(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings, trying them in order."""
    return "|".join(re.escape(literal) for literal in literals)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Avoids ``$``, which would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
