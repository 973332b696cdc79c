"""Table schemas for every layer.

Reads use these schemas instead of schema inference, and rows are cast to them on write, so
all downstream consumers see the same rounding for a stored column.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

PRICE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
# App timestamps are wall-clock values and must not be converted between time zones.
TIMESTAMP_NTZ = "timestamp_ntz"

# When and by whom a row was loaded.
AUDIT_COLUMNS = {"created_at": "timestamp", "created_by": "string"}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. Audited tables also store the audit columns."""

    name: str
    columns: Mapping[str, str]
    audited: bool = True
    # Low-cardinality partition column, with one directory per value.
    partitioned_by: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **(AUDIT_COLUMNS if self.audited else {})}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.stored_columns.items()
        )

    @property
    def unpartitioned(self) -> Self:
        return replace(self, partitioned_by=None)

    def named(self, name: str) -> Self:
        return replace(self, name=name)


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


# Inputs

SOURCE_DOCS = Table(
    "source_docs",
    dict(doc_id="bigint", collection="string", body="string"),
    audited=False,
)
ENTRY_CHANGES = Table(
    "entry_changes",
    dict(
        change_id="bigint",
        entry_id="bigint",
        op="string",
        changed_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        doc="struct<date:string,items:string,paid_by:string,price:string,"
        "owed_all:boolean,owed_by:array<string>>",
    ),
    audited=False,
)
_EXPENSE_FIELDS = dict(
    date="date",
    items="string",
    paid_by="string",
    price=PRICE,
    owed_all="boolean",
    owed_by="array<string>",
)
ENTRY_EXPORT = Table(
    "entry_export", dict(entry_id="bigint", **_EXPENSE_FIELDS), audited=False
)
ITEM_LABELS = Table(
    "item_labels",
    dict(label_id="bigint", item="string", category="string"),
    audited=False,
)
CATEGORY_RULES = Table(
    "category_rules",
    dict(rule_id="bigint", keyword="string", category="string"),
    audited=False,
)

# Bronze

BRONZE_USERS = Table(
    "bronze_users", _columns_of_type("string", "username", "admin", "user_created_at")
)
BRONZE_ENTRIES = Table(
    "bronze_entries",
    _columns_of_type(
        "string",
        "paid_by",
        "entry_created_at",
        "entry_created_by",
        "date",
        "items",
        "notes",
        "owed_all",
        "owed_by",
        "previous_versions",
        "price",
        "updated_at",
    ),
)
BRONZE_ACTIVITIES = Table(
    "bronze_activities",
    _columns_of_type("string", "username", "activity", "activity_created_at", "date"),
)

# Column widths, in characters, declared by a relational copy of the bronze tables.
DECLARED_WIDTHS = dict(
    admin=5, items=100, owed_by=100, notes=250, activity=250, previous_versions=2500
)
DEFAULT_WIDTH = 25

REJECTED_DOCS = Table("rejected_docs", dict(doc_id="bigint", collection="string"))

# Silver

SILVER_USERS = Table(
    "silver_users",
    dict(username="string", admin="boolean", user_created_at=TIMESTAMP_NTZ),
)
SILVER_ENTRIES = Table(
    "silver_entries",
    dict(
        date="date",
        items="string",
        paid_by="string",
        notes="string",
        price=PRICE,
        entry_updated_at=TIMESTAMP_NTZ,
        owed_all="boolean",
        owed_by="string",
        previous_versions="string",
        entry_created_at=TIMESTAMP_NTZ,
        entry_created_by="string",
    ),
)
SILVER_ACTIVITIES = Table(
    "silver_activities",
    dict(
        username="string",
        date="date",
        activity="string",
        activity_created_at=TIMESTAMP_NTZ,
    ),
)

CALENDAR_ATTRIBUTES = dict(
    day_of_month="int",
    day_of_week="int",
    day_name="string",
    day_short_name="string",
    is_weekend="boolean",
    week_of_month="int",
    week_of_year="int",
    month="int",
    month_name="string",
    month_short_name="string",
    quarter="int",
    year="int",
    year_month="string",
    year_quarter="string",
    month_third="string",
    is_leap_year="boolean",
    day_of_year="int",
    first_day_of_month="date",
    last_day_of_month="date",
    days_in_month="int",
    is_first_day_of_month="boolean",
    is_last_day_of_month="boolean",
)
CALENDAR = Table(
    "calendar_dim", dict(date="date", **CALENDAR_ATTRIBUTES), audited=False
)

WIDE = Table(
    "denorm_wide",
    dict(
        username="string",
        date="date",
        items="string",
        paid_by="string",
        notes="string",
        price=PRICE,
        owed_all="boolean",
        owed_by="string",
        previous_versions="string",
        entry_updated_at=TIMESTAMP_NTZ,
        entry_created_at=TIMESTAMP_NTZ,
        activity="string",
        activity_created_at=TIMESTAMP_NTZ,
        admin="boolean",
        user_created_at=TIMESTAMP_NTZ,
        **CALENDAR_ATTRIBUTES,
    ),
    partitioned_by="year_month",
)

# Gold

_USER_MONTH = _columns_of_type("string", "username", "year_month")
_ACTION_COUNTS = _columns_of_type(
    "bigint", "activity_count", "create_count", "visit_count", "modification_count"
)

SPENDING_PER_USER_MONTHLY = Table(
    "spending_per_user_monthly", dict(**_USER_MONTH, total_spending=TOTAL_TYPE)
)
USER_MONTHLY_SHARE = Table(
    "user_monthly_share",
    _USER_MONTH
    | _columns_of_type(
        TOTAL_TYPE,
        "user_monthly_spending",
        "monthly_total_combined",
        "user_monthly_share",
    ),
)
USER_ENTRY_FREQUENCY = Table(
    "user_entry_frequency",
    dict(**_USER_MONTH, entry_count="bigint", avg_price=PRICE, median_price=PRICE),
)
DEBT_LEDGER = Table(
    "debt_ledger",
    dict(
        debtor="string", creditor="string", year_month="string", net_balance=TOTAL_TYPE
    ),
)
USER_NET_BALANCES = Table(
    "user_net_balances", dict(**_USER_MONTH, net_balance=TOTAL_TYPE)
)
USER_TRENDS = Table(
    "user_trends",
    _USER_MONTH
    | _columns_of_type(
        TOTAL_TYPE,
        "mom_net_spend_change",
        "mom_net_credited_change",
        "mom_net_debted_change",
    ),
)
BUSIEST_DAYS = Table("busiest_days", dict(day_of_month="int", activity_count="bigint"))
USER_ENGAGEMENT = Table(
    "user_engagement",
    dict(
        username="string",
        year="int",
        month="int",
        week_of_month="int",
        active_days="bigint",
        **_ACTION_COUNTS,
    ),
)
USER_ACTIVITIES = Table(
    "user_activities",
    dict(
        username="string",
        time_of_the_day="string",
        **_ACTION_COUNTS,
        modification_ratio="double",
    ),
)
USER_WEEKEND_ACTIVITIES = Table(
    "user_weekend_activities",
    dict(username="string", is_weekend="boolean") | dict(USER_ACTIVITIES.columns),
)
EXPENSE_STATS = Table(
    "expense_stats",
    dict(
        expense_type="string",
        year_month="string",
        min_amount=PRICE,
        avg_amount=PRICE,
        max_amount=PRICE,
        total_amount=TOTAL_TYPE,
        no_of_entries="bigint",
    ),
)
EXPENSE_CATEGORIES = Table(
    "expense_categories",
    dict(
        expense_category="string",
        year="int",
        month="int",
        week_of_month="int",
        expense_count="bigint",
        min_expense=PRICE,
        average_expense="double",
        max_expense=PRICE,
    ),
)
TOP_ITEMS = Table(
    "top_items",
    dict(
        expense_final_category="string",
        frequency="bigint",
        original_phrasings="array<string>",
    ),
    audited=False,
)
ITEM_PHRASINGS = Table(
    "item_phrasings",
    dict(expense_final_category="string", item="string", frequency="bigint"),
)

# Data quality

DQ_CHECKS = Table(
    "dq_checks",
    dict(
        id="bigint",
        type="string",
        active="boolean",
        description="string",
        target_schema="string",
        target_table="string",
        target_column="string",
        range_check="boolean",
        lower_range=PRICE,
        upper_range=PRICE,
    ),
    audited=False,
)
DQ_RESULTS = Table(
    "dq_results",
    dict(
        id="bigint",
        table_name="string",
        result="string",
        execution_date=TIMESTAMP_NTZ,
        comments="string",
        run_id="string",
    ),
    audited=False,
)
DATA_DICTIONARY = Table(
    "data_dictionary",
    _columns_of_type("string", "table_name", "column_name", "data_type", "description")
    | _columns_of_type("bigint", "row_count", "null_count", "distinct_count")
    | dict(max_length="int", min_value="string", max_value="string"),
)
QUARANTINED_ENTRIES = Table(
    "quarantined_entries", dict(**SILVER_ENTRIES.columns, failed_rules="array<int>")
)

# Change data capture (CDC) and streaming

CURRENT_ENTRIES = Table(
    "current_entries",
    dict(
        entry_id="bigint",
        change_id="bigint",
        changed_at=TIMESTAMP_NTZ,
        **_EXPENSE_FIELDS,
        is_deleted="boolean",
        id_range="int",
        batch="string",
    ),
    audited=False,
    partitioned_by="id_range",
)
EXPORT_CHANGES = Table(
    "export_changes",
    dict(
        entry_id="bigint",
        op="string",
        changed_fields="array<string>",
        **_EXPENSE_FIELDS,
    ),
)
ENTRY_HISTORY = Table(
    "entry_history",
    dict(
        change_id="bigint",
        entry_id="bigint",
        version_no="int",
        valid_from=TIMESTAMP_NTZ,
        valid_to=TIMESTAMP_NTZ,
        is_current="boolean",
        paid_by="string",
        price=PRICE,
    ),
)
MONTHLY_TOTALS = Table(
    "monthly_totals",
    _columns_of_type("string", "paid_by", "year_month")
    | dict(
        entry_count="bigint",
        priced_count="bigint",
        total_spending=TOTAL_TYPE,
        batch="string",
    ),
    audited=False,
    partitioned_by="year_month",
)
USER_BALANCES = Table(
    "user_balances",
    dict(username="string", net_balance=TOTAL_TYPE, batch="string"),
    audited=False,
)
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    dict(hour_start=TIMESTAMP_NTZ)
    | _columns_of_type(
        "bigint", "activity_count", "visit_count", "create_count", "modification_count"
    ),
)
ENTRY_MATCHES = Table(
    "entry_activity_matches",
    dict(
        paid_by="string",
        matched_at=TIMESTAMP_NTZ,
        kind="string",
        items="string",
        price=PRICE,
        activity="string",
    ),
)
MATCH_CANDIDATES = Table(
    "entry_activity_candidates",
    dict(ENTRY_MATCHES.columns, label="string"),
    audited=False,
)
CONSUMED_FILES = Table(
    "consumed_files",
    dict(path="string", length="bigint", modified_at="timestamp"),
    audited=False,
)
DAILY_VIOLATIONS = Table(
    "daily_violations",
    dict(created_on="date", rule_id="int", violations="bigint", rows_checked="bigint"),
)

INPUT_TABLES = (SOURCE_DOCS, ENTRY_CHANGES, ITEM_LABELS, CATEGORY_RULES, DQ_CHECKS)
BRONZE_TABLES = (BRONZE_USERS, BRONZE_ENTRIES, BRONZE_ACTIVITIES)
CLEANED_TABLES = (SILVER_USERS, SILVER_ENTRIES, SILVER_ACTIVITIES)
GOLD_TABLES = (
    SPENDING_PER_USER_MONTHLY,
    USER_MONTHLY_SHARE,
    USER_ENTRY_FREQUENCY,
    DEBT_LEDGER,
    USER_NET_BALANCES,
    USER_TRENDS,
    BUSIEST_DAYS,
    USER_ENGAGEMENT,
    USER_ACTIVITIES,
    EXPENSE_STATS,
    EXPENSE_CATEGORIES,
    TOP_ITEMS,
)
LAYER_BY_TABLE = {
    **dict.fromkeys(BRONZE_TABLES, "bronze"),
    **dict.fromkeys((*CLEANED_TABLES, CALENDAR, WIDE), "silver"),
    **dict.fromkeys(GOLD_TABLES, "gold"),
}
