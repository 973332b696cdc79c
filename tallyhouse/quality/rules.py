"""Data quality rule definitions, both built-in and configured in ``dq_checks``."""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tallyhouse.catalog import (
    CLEANED_TABLES,
    DQ_CHECKS,
    LAYER_BY_TABLE,
    SILVER_ACTIVITIES,
    SILVER_ENTRIES,
    SILVER_USERS,
    Table,
)
from tallyhouse.functions.money import HIGHEST_PRICE, LOWEST_PRICE
from tallyhouse.operators.reshape import create_literal_df
from tallyhouse.sources.warehouse import conform_to_schema

MAX_RULES = 10_000

# Result codes that have no violation count.
SUCCESS = "SUCCESS"
UNSUPPORTED_CHECK_TYPE = "UNSUPPORTED_CHECK_TYPE"
INVALID_RULE = "INVALID_RULE"


class CheckType(Enum):
    """Supported check types. Each value is the message template for a non-zero violation count."""

    NULL = "NULL_VIOLATION (%d records)"
    RANGE = "RANGE_VIOLATION (%d records)"
    # Row count minus distinct count, so every null counts as a duplicate.
    UNIQUE = "UNIQUENESS_VIOLATION (%d duplicates)"
    # Number of value combinations that occur more than once, treating nulls as equal.
    DUPLICATE = "DUPLICATE_ROWS (%d groups)"


@dataclass(frozen=True)
class Rule:
    """A check on a table's ``target`` column, or on a comma-separated list of columns for DUPLICATE."""

    id: int
    table: Table
    type: str
    target: str
    range_check: bool = False
    lower: Decimal | int | None = None
    upper: Decimal | int | None = None

    @property
    def check(self) -> CheckType | None:
        """The check type, or None if unsupported. Only ``range_check`` selects RANGE, and it overrides ``type``."""
        if self.range_check:
            return CheckType.RANGE
        return (
            None
            if self.type == CheckType.RANGE.name
            else CheckType.__members__.get(self.type)
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(sorted(set(self.target.replace(" ", "").lower().split(","))))

    @property
    def is_per_row(self) -> bool:
        """Whether this is a row-level rule, evaluated independently of other rows."""
        return self.check in (CheckType.NULL, CheckType.RANGE)

    @property
    def comment(self) -> str:
        layer_prefix = (
            f"{LAYER_BY_TABLE[self.table]}." if self.table in LAYER_BY_TABLE else ""
        )
        return f"{self.type} check on {layer_prefix}{self.table.name}.{self.target}"

    def defect(self, schema: StructType) -> str | None:
        """Return an error code if the rule cannot run against this schema, otherwise None."""
        if self.check is None:
            return UNSUPPORTED_CHECK_TYPE
        if not set(self.columns) <= set(schema.names) or (
            "," in self.target and self.check is not CheckType.DUPLICATE
        ):
            return INVALID_RULE
        if self.check is CheckType.RANGE and not isinstance(
            schema[self.columns[0]].dataType, NumericType
        ):
            return INVALID_RULE
        return None

    def is_broken(self) -> Column:
        """Return the violation predicate for a row-level rule. Range checks ignore null values and null bounds."""
        value = F.col(self.columns[0])
        if self.check is CheckType.NULL:
            return value.isNull()
        return F.coalesce(
            (value < F.lit(self.lower)) | (value > F.lit(self.upper)), F.lit(False)
        )


DEFAULT_RULES = (
    Rule(1, SILVER_USERS, "NULL", "username"),
    Rule(2, SILVER_USERS, "UNIQUE", "username"),
    Rule(3, SILVER_USERS, "DUPLICATE", "username"),
    Rule(4, SILVER_USERS, "NULL", "username"),
    Rule(5, SILVER_USERS, "NULL", "admin"),
    Rule(6, SILVER_USERS, "NULL", "user_created_at"),
    Rule(7, SILVER_ENTRIES, "NULL", "date"),
    Rule(8, SILVER_ENTRIES, "NULL", "items"),
    Rule(9, SILVER_ENTRIES, "NULL", "paid_by"),
    Rule(10, SILVER_ENTRIES, "NULL", "price"),
    Rule(11, SILVER_ENTRIES, "NULL", "owed_by"),
    Rule(12, SILVER_ENTRIES, "NULL", "entry_created_at"),
    Rule(13, SILVER_ENTRIES, "NULL", "entry_created_by"),
    Rule(
        14,
        SILVER_ENTRIES,
        "RANGE",
        "price",
        range_check=True,
        lower=LOWEST_PRICE,
        upper=HIGHEST_PRICE,
    ),
    Rule(15, SILVER_ENTRIES, "DUPLICATE", ", ".join(SILVER_ENTRIES.columns)),
    Rule(16, SILVER_ACTIVITIES, "NULL", "username"),
    Rule(17, SILVER_ACTIVITIES, "NULL", "date"),
    Rule(18, SILVER_ACTIVITIES, "NULL", "activity"),
    Rule(19, SILVER_ACTIVITIES, "NULL", "activity_created_at"),
)


def get_table_rules(table: Table, rules: Iterable[Rule] = DEFAULT_RULES) -> list[Rule]:
    return [rule for rule in rules if rule.table is table]


# Built-in row-level rules for expenses.
ENTRY_ROW_RULES = tuple(
    rule for rule in get_table_rules(SILVER_ENTRIES) if rule.is_per_row
)


def parse_active_rules(
    dq_checks: DataFrame, tables: Iterable[Table] = CLEANED_TABLES
) -> list[Rule]:
    """Return the active rules for ``tables``. A rule's target layer and table must be uppercase to match."""
    tables_by_name = {
        f"{LAYER_BY_TABLE[table]}.{table.name}".upper(): table for table in tables
    }
    is_applicable = F.col("active") & F.concat(
        "target_schema", F.lit("."), "target_table"
    ).isin(*tables_by_name)
    rows = dq_checks.filter(is_applicable).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"More than {MAX_RULES} quality rules are active; split them over several runs."
        )
    return [
        Rule(
            row.id,
            tables_by_name[f"{row.target_schema}.{row.target_table}"],
            row.type,
            row.target_column,
            row.range_check,
            row.lower_range,
            row.upper_range,
        )
        for row in rows
    ]


def to_dq_checks(
    spark: SparkSession, rules: Iterable[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Convert rules to active ``dq_checks`` rows for seeding that table."""
    records = (
        dict(
            id=rule.id,
            type=rule.type,
            active=True,
            description=rule.comment,
            target_schema=LAYER_BY_TABLE[rule.table].upper(),
            target_table=rule.table.name.upper(),
            target_column=rule.target,
            range_check=rule.range_check,
            lower_range=rule.lower,
            upper_range=rule.upper,
        )
        for rule in rules
    )
    return conform_to_schema(create_literal_df(spark, records), DQ_CHECKS)
