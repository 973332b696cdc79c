"""Parse and format an expense's member list, which the text layer stores as ``[a, b]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_pieces(text: Column | str) -> Column:
    """Strip the brackets and split on commas without trimming. ``''`` yields one empty element; null stays null."""
    prefix_len = F.startswith(text, F.lit("[")).cast("int")
    suffix_len = F.endswith(text, F.lit("]")).cast("int")
    return F.split(
        F.substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len), ","
    )


def list_members(text: Column | str) -> Column:
    """Split a member list into trimmed names, keeping blanks and duplicates."""
    return F.transform(list_pieces(text), lambda member: F.trim(member))


def format_member_list(members: Column) -> Column:
    """Format an array of names as ``[a, b]``."""
    return F.concat(F.lit("["), F.array_join(members, ", "), F.lit("]"))
