"""Check that compiled and join-based keyword rules produce the same categories."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import BRONZE_TABLES, CATEGORY_RULES
from tallyhouse.operators.keywords import CompiledRules, JoinedRules, KeywordRule
from tallyhouse.sources.keywords import keyword_rules
from tests.support import make_df, collect_rows

RULES = [
    KeywordRule(5, "bus", "transport"),
    KeywordRule(2, "RICE", "groceries"),
    KeywordRule(1, "", "nothing"),
    KeywordRule(3, "c++", "books"),
    KeywordRule(4, "bus pass", "fees"),
    KeywordRule(6, "(?)", "unsure"),
]


def categorize_items(spark, rules, items) -> dict[str, str]:
    return dict(
        collect_rows(
            rules.categorize(make_df(spark, "item string", zip(items))),
            "item",
            "category",
        )
    )


@pytest.mark.parametrize("joined", [False, True])
def test_applies_lowest_numbered_rule_with_whole_word_match(spark, joined):
    rules = (
        JoinedRules(make_df(spark, CATEGORY_RULES.ddl, RULES))
        if joined
        else CompiledRules(RULES)
    )
    expected = {
        "2x bus": "transport",
        "bus, rice": "groceries",
        "a bus pass": "fees",
        "bus passes": "transport",
    }
    expected |= {"c++": "books", "tea (?)": "unsure"}
    expected |= dict.fromkeys(
        ["business", "bus_1", "2bus", "ébus", "ccc", "tea(?)", ""], "other"
    )
    assert categorize_items(spark, rules, expected) == expected


def test_category_defaults_to_other_without_rules(spark):
    assert categorize_items(spark, CompiledRules([]), ["bus"]) == {"bus": "other"}
