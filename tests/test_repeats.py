"""Tests that audits count duplicates exactly while shuffling few full rows."""

from unittest.mock import patch

import pytest

from tallyhouse import catalog
from tallyhouse.operators.repeats import BLOOM_FILTER_WORDS, possible_repeats
from tallyhouse.plans.audit import dq_audit_layers
from tallyhouse.quality.rules import Rule
from tallyhouse.quality.suite import evaluate, evaluate_stored
from tallyhouse.silver.cleaning import count_copies
from tests.support import make_entry, make_df, collect_rows, make_user


@pytest.mark.parametrize(("words", "most"), [(BLOOM_FILTER_WORDS, 410), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(10_000).selectExpr("string(nullif(id % 9800, 0)) AS name")
    candidates_df = possible_repeats(df, ["name"], words)
    assert candidates_df.groupBy("name").count().filter("count = 2").count() == 200
    assert candidates_df.count() <= most


def test_evaluate_stored_matches_evaluate(spark):
    values = [
        ("a", None),
        (None, "a"),
        (None, None),
        (None, None),
        *[("b", "c")] * 3,
        ("B", "c"),
        ("b ", "c"),
    ]
    df = make_df(spark, "username string, admin string", values)
    expected = {
        ("DUPLICATE", "username, admin"): "DUPLICATE_ROWS (2 groups)",
        ("DUPLICATE", "ADMIN,USERNAME"): "DUPLICATE_ROWS (2 groups)",
        ("DUPLICATE", "admin"): "DUPLICATE_ROWS (2 groups)",
        ("DUPLICATE", "missing"): "INVALID_RULE",
        ("UNIQUE", "username"): "UNIQUENESS_VIOLATION (5 duplicates)",
        ("NULL", "admin"): "NULL_VIOLATION (3 records)",
    }
    rules = [
        Rule(rule_id, catalog.BRONZE_USERS, *rule_args)
        for rule_id, rule_args in enumerate(expected)
    ]
    for evaluator in (evaluate, evaluate_stored):
        assert collect_rows(evaluator(df, rules), "id", "result") == list(
            enumerate(expected.values())
        )
    assert collect_rows(evaluate_stored(df.distinct(), rules[:1]), "result") == [
        ("SUCCESS",)
    ]


def test_audit_cleans_activities_once_and_compares_only_duplicate_candidates(
    spark, source
):
    source.add(catalog.BRONZE_USERS, [make_user("ann")])
    source.add(catalog.BRONZE_ENTRIES, [make_entry()])
    source.add(
        catalog.BRONZE_ACTIVITIES, [dict(username="ann", activity="logged in")] * 2
    )
    with (
        patch(
            "tallyhouse.silver.cleaning.count_copies", wraps=count_copies
        ) as count_copies_spy,
        patch(
            "tallyhouse.quality.suite.possible_repeats", wraps=possible_repeats
        ) as possible_repeats_spy,
    ):
        results_df = dq_audit_layers(spark, source)
    assert (2, "DUPLICATE_ROWS (1 groups)") in collect_rows(results_df, "id", "result")
    assert (count_copies_spy.call_count, possible_repeats_spy.call_count) == (1, 3)
