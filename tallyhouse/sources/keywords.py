"""Load the keyword rules used to categorize items."""

from pyspark.sql import SparkSession

from tallyhouse.catalog import CATEGORY_RULES
from tallyhouse.operators.keywords import KeywordRules, load_keyword_rules
from tallyhouse.sources.inputs import open_table_source


class MissingRulesError(LookupError):
    """Raised when the source has no rules table for categorizing items."""


def keyword_rules(spark: SparkSession, source: str) -> KeywordRules:
    """Load the rules from the ``category_rules`` table in ``source``. The table must exist but may be empty."""
    table_source = open_table_source(spark, source)
    if not table_source.exists(CATEGORY_RULES):
        raise MissingRulesError(
            f"The source has no {CATEGORY_RULES.name} table to sort items by."
        )
    return load_keyword_rules(table_source.read(CATEGORY_RULES))
