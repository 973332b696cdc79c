"""Categorize items using prioritized keyword rules.

A rule matches when the item contains its lowercased keyword as a literal whole word. The matching
rule with the lowest id takes precedence, and items with no match are categorized as ``other``.
"""

from collections.abc import Iterable
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import build_alternation_regex, digest, is_non_empty
from tallyhouse.operators.joins import lookup_join

UNCATEGORIZED = "other"
MAX_COMPILED_RULES = 500

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
_BEFORE_WORD = f"(?<!{_WORD_CHARACTER})"
_AFTER_WORD = f"(?!{_WORD_CHARACTER})"
_TOKEN = f"(?s){_WORD_CHARACTER}+|."


class KeywordRule(NamedTuple):
    rule_id: int
    keyword: str
    category: str


class KeywordRules(Protocol):
    def categorize(self, df: DataFrame) -> DataFrame:
        """Add the ``category``, ``rule_id`` and ``keyword`` of the highest-priority rule matching each ``item``."""

    def categorize_baskets(self, df: DataFrame) -> DataFrame:
        """Add the ``categories`` of all items in each row's ``basket``, in no guaranteed order."""


def load_keyword_rules(category_rules: DataFrame) -> KeywordRules:
    """Load rules from a table, compiling small rule sets into a regex and using a join for larger ones."""
    first_rows = category_rules.select(*KeywordRule._fields).take(
        MAX_COMPILED_RULES + 1
    )
    if len(first_rows) > MAX_COMPILED_RULES:
        return JoinedRules(category_rules)
    return CompiledRules(KeywordRule(*row) for row in first_rows)


class CompiledRules:
    """Rules compiled into a single regex, so each item is scanned once with no shuffle."""

    def __init__(self, rules: Iterable[KeywordRule]):
        self._rules = sorted(rule for rule in rules if rule.keyword)

    def categorize(self, df: DataFrame) -> DataFrame:
        rule_index = F.col("_place")
        return df.withColumn("_place", self._place_of_winner(F.col("item"))).select(
            *df.columns,
            self._category_at(rule_index).alias("category"),
            self._field_at(rule_index, "rule_id", "bigint").alias("rule_id"),
            self._field_at(rule_index, "keyword").alias("keyword"),
        )

    def categorize_baskets(self, df: DataFrame) -> DataFrame:
        categories = F.transform(
            "basket", lambda item: self._category_at(self._place_of_winner(item))
        )
        return df.withColumn("categories", categories)

    def _place_of_winner(self, item: Column) -> Column:
        if not self._rules:
            return F.lit(None).cast("int")
        keywords = [rule.keyword.lower() for rule in self._rules]
        # The lookahead is zero-width, so overlapping keywords are all matched.
        matches = F.regexp_extract_all(
            item,
            F.lit(
                f"{_BEFORE_WORD}(?=({build_alternation_regex(keywords)}){_AFTER_WORD})"
            ),
            1,
        )
        ranked_keywords = F.lit(keywords)
        return F.array_min(
            F.transform(
                matches, lambda keyword: F.array_position(ranked_keywords, keyword) - 1
            )
        ).cast("int")

    def _category_at(self, rule_index: Column) -> Column:
        return F.coalesce(self._field_at(rule_index, "category"), F.lit(UNCATEGORIZED))

    def _field_at(self, rule_index: Column, name: str, dtype: str = "string") -> Column:
        return F.get(
            F.lit([getattr(rule, name) for rule in self._rules]).cast(
                f"array<{dtype}>"
            ),
            rule_index,
        )


class JoinedRules:
    """Join-based matching for any number of rules. Each is only tested on items containing its keyword's first token."""

    def __init__(self, category_rules: DataFrame):
        keyword = F.lower("keyword")
        escaped_keyword = F.regexp_replace(keyword, r"\p{Punct}", r"\\$0")
        self._rules = category_rules.filter(is_non_empty("keyword")).select(
            F.regexp_extract(keyword, _TOKEN, 0).alias("token"),
            F.concat(F.lit(_BEFORE_WORD), escaped_keyword, F.lit(_AFTER_WORD)).alias(
                "pattern"
            ),
            F.struct(*KeywordRule._fields).alias("rule"),
        )

    def categorize(self, df: DataFrame) -> DataFrame:
        best_matches = (
            df.select("item")
            .distinct()
            .withColumn(
                "token",
                F.explode(
                    F.array_distinct(F.regexp_extract_all("item", F.lit(_TOKEN), 0))
                ),
            )
            .join(self._rules, "token")
            .filter(F.regexp_like("item", "pattern"))
            .groupBy("item")
            .agg(F.min("rule").alias("rule"))
        )
        category = F.coalesce("rule.category", F.lit(UNCATEGORIZED)).alias("category")
        return lookup_join(df, best_matches, "item").select(
            *df.columns, category, "rule.rule_id", "rule.keyword"
        )

    def categorize_baskets(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_basket_id", digest(F.to_json("basket")))
        items = (
            keyed_df.select("_basket_id", "basket")
            .distinct()
            .select("_basket_id", F.explode("basket").alias("item"))
        )
        basket_categories = (
            self.categorize(items)
            .groupBy("_basket_id")
            .agg(F.collect_list("category").alias("categories"))
        )
        return lookup_join(keyed_df, basket_categories, "_basket_id").drop("_basket_id")
