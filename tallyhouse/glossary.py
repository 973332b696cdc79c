"""Column descriptions for the silver and gold tables."""

from tallyhouse import catalog
from tallyhouse.catalog import Table

_ACCOUNTS_AND_ACTIVITIES = dict(
    username="The account's name, exactly as it was typed.",
    admin="Whether the account is an administrator's; null if unknown.",
    user_created_at="When the account signed up, in wall-clock time.",
    activity="The sentence that the app logged, which starts with its verb.",
    activity_created_at="When the activity was logged, in wall-clock time.",
)
_EXPENSES = dict(
    date="The day of the expense, which may lie before the day on which it was recorded.",
    items="What was bought, as free text.",
    paid_by="The name of who paid, exactly as it was typed.",
    notes="Remarks on the expense, as free text.",
    price="The amount paid, rounded to cents; null if zero, missing or unreadable.",
    owed_all="Whether the whole household shares the expense; null if unknown.",
    owed_by="The names of those who share the expense, written as [a, b].",
    previous_versions="The versions that edits have replaced, as opaque text.",
    entry_created_at="When the expense was recorded, in wall-clock time.",
    entry_created_by="The name of who recorded the expense.",
    entry_updated_at="When the expense was last edited, midnight if only the day is known; null if never.",
)
_CALENDAR = dict(
    day_of_month="The day of the month, from 1 to 31.",
    day_of_week="The day of the week, from 1 for Sunday to 7 for Saturday.",
    day_name="The weekday's English name.",
    day_short_name="The first three letters of the weekday's name.",
    is_weekend="Whether the day is a Saturday or a Sunday.",
    week_of_month="The day of the month divided by 7, rounded up.",
    week_of_year="The week of the year by ISO 8601.",
    month="The month of the year, from 1 to 12.",
    month_name="The month's English name.",
    month_short_name="The first three letters of the month's name.",
    quarter="The quarter of the year, from 1 to 4.",
    year="The calendar year.",
    year_month="The month of the expense's day, such as 2024-07; null for a day outside the calendar.",
    year_quarter="The quarter with its year, such as 2024-Q3.",
    month_third="First up to the 10th of a month, Second up to the 20th, and Third after that.",
    is_leap_year="Whether the year has 366 days.",
    day_of_year="The day of the year, from 1 to 366.",
    first_day_of_month="The date on which the month begins.",
    last_day_of_month="The date on which the month ends.",
    days_in_month="The length of the month in days.",
    is_first_day_of_month="Whether the month begins on this day.",
    is_last_day_of_month="Whether the month ends on this day.",
)
_MONEY = dict(
    total_spending="The sum of what the user paid in the month.",
    user_monthly_spending="The sum of what the user paid in the month.",
    monthly_total_combined="The sum of what everybody paid in the month.",
    user_monthly_share="The user's percentage of what everybody paid in the month.",
    entry_count="The user's expenses in the month that differ in day, items or price.",
    avg_price="The mean price of the user's expenses in the month.",
    median_price="The exact median price of the user's expenses in the month.",
    debtor="Who shares in expenses that the creditor paid.",
    creditor="Who paid for expenses that the debtor shares in.",
    net_balance="What the debtor owes the creditor for the month, less what is owed the other way.",
    mom_net_spend_change="The change in spending since the user's last month with expenses, divided by 100.",
    mom_net_credited_change="The same change in the user's positive balances as a creditor, divided by 100.",
    mom_net_debted_change="The same change in the user's negative balances as a creditor, divided by 100.",
)
_USAGE = dict(
    activity_count="The number of distinct logged activities.",
    active_days="The number of days with at least one activity.",
    visit_count="The activities whose verb is opened or logged.",
    create_count="The activities whose verb is created.",
    modification_count="The activities whose verb is updated or deleted.",
    modification_ratio="The modifications as a fraction of all activities.",
    time_of_the_day="Morning before noon, Afternoon before 6 PM, and Night after that or without a time.",
)
_PATTERNS = dict(
    expense_type="Who shares: all-shared, one-on-one-shared or semi-shared.",
    min_amount="The lowest price of this type in the month.",
    avg_amount="The mean price of this type in the month.",
    max_amount="The highest price of this type in the month.",
    total_amount="The sum of the prices of this type in the month.",
    no_of_entries="The number of expenses of this type in the month.",
    expense_category="The size of the price: Small, Standard, Moderate, Big, or Huge, which includes no price.",
    expense_count="The number of expenses of this size in the week.",
    min_expense="The lowest price of this size in the week.",
    average_expense="The unrounded mean price of this size in the week.",
    max_expense="The highest price of this size in the week.",
    expense_final_category="The category that most of an expense's recognised items have, or other.",
    frequency="The number of items in the category's expenses.",
    original_phrasings="The distinct wordings of those items, in order.",
)
_DEFAULT_DESCRIPTIONS = (
    _ACCOUNTS_AND_ACTIVITIES | _EXPENSES | _CALENDAR | _MONEY | _USAGE | _PATTERNS
)

_PAYER = dict(username="The payer's account; null if no account has the payer's name.")
_ACTOR = dict(
    username="The name under which the activity was logged, which need not have an account."
)
_TABLE_OVERRIDES = {
    catalog.SILVER_ACTIVITIES: dict(
        _ACTOR, date="The day that the app filed the activity under."
    ),
    catalog.WIDE: dict(
        _PAYER,
        activity="The log line that vouches for the expense; null if it predates the log.",
    ),
    catalog.SPENDING_PER_USER_MONTHLY: _PAYER,
    catalog.USER_MONTHLY_SHARE: _PAYER,
    catalog.USER_ENTRY_FREQUENCY: _PAYER,
    catalog.USER_TRENDS: _PAYER,
    catalog.USER_NET_BALANCES: dict(
        username="The creditor's name, which need not have an account.",
        net_balance="The sum of the creditor's balances in the month's ledger, positive and negative.",
    ),
    catalog.USER_ENGAGEMENT: _ACTOR,
    catalog.USER_ACTIVITIES: _ACTOR,
}


def get_column_description(table: Table, column: str) -> str:
    return _TABLE_OVERRIDES.get(table, {}).get(column) or _DEFAULT_DESCRIPTIONS[column]
