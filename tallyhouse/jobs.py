"""Registry of jobs and reports by area. Each takes a SparkSession and a source directory and returns a DataFrame.

Jobs that write tables also accept a ``target`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from tallyhouse.bronze import landing, loading
from tallyhouse.changes import batches, delivery, exports, history, wide_months
from tallyhouse.debts import costs, network, settlement, shares, timeline
from tallyhouse.gold import behavior, debt, patterns, spending
from tallyhouse.insights import (
    anomalies,
    audience,
    baskets,
    inflation,
    items,
    totals,
    usage,
)
from tallyhouse.models import categories, churn, forecast, prices, segments
from tallyhouse.plans import (
    audit,
    bronze,
    database,
    dictionary,
    end_to_end,
    gold,
    publish,
    silver,
)
from tallyhouse.quality import consistency, profiles, quarantine, suite, volumes
from tallyhouse.silver import tables
from tallyhouse.streaming import activities, balances, ingest, monitor

JOB_GROUPS = {
    "Whole layers": (
        end_to_end.run_end_to_end,
        bronze.run_bronze,
        silver.run_silver,
        gold.run_financial_trends,
        gold.run_debt_analysis,
        gold.run_user_behavior,
        gold.run_expense_patterns,
        publish.publish_gold_jdbc,
    ),
    "Bronze tables": (
        landing.land_collections,
        loading.load_bronze_users,
        loading.load_bronze_entries,
        loading.load_bronze_activities,
    ),
    "Silver tables": (
        tables.silver_users,
        tables.silver_entries,
        tables.silver_activities,
        tables.denorm_wide,
    ),
    "Gold tables": (
        spending.spending_per_user_monthly,
        spending.user_monthly_share,
        spending.user_entry_frequency,
        debt.debt_ledger,
        debt.user_net_balances,
        debt.user_trends,
        behavior.busiest_days,
        behavior.user_engagement,
        behavior.user_activities,
        behavior.user_weekend_activities,
        patterns.expense_stats,
        patterns.expense_categories,
        patterns.top_items,
        patterns.item_phrasings,
    ),
    "Data quality": (
        suite.dq_run_suite,
        suite.dq_default_rules,
        audit.dq_audit_layers,
        quarantine.quarantine_entries,
        profiles.parse_failure_profile,
        profiles.declared_width_check,
        profiles.document_field_drift,
        consistency.invalid_user_references,
        consistency.timestamp_consistency,
        consistency.entry_log_reconciliation,
        consistency.orphan_activities,
        volumes.daily_volume_check,
        dictionary.data_dictionary,
    ),
    "Users and usage": (
        audience.monthly_active_users,
        audience.cohort_retention,
        audience.admin_vs_regular,
        audience.approx_active_users,
        usage.activity_peaks,
        usage.activity_heatmap,
        usage.activity_sessions,
        usage.visit_to_entry_delay,
    ),
    "Spending": (
        totals.spend_rollup,
        totals.rolling_user_spend,
        totals.spending_spikes,
        totals.sharing_breadth,
        totals.approx_price_quantiles,
        anomalies.double_submitted_entries,
        anomalies.recurring_expenses,
        anomalies.price_outliers,
        inflation.price_inflation,
    ),
    "Items": (
        items.extract_items,
        items.categorize_by_rules,
        items.category_spend,
        items.top_items_per_user,
        items.item_spelling_variants,
        items.approx_frequent_items,
        baskets.items_bought_together,
    ),
    "Debts": (
        shares.explode_members,
        shares.user_debt_positions,
        costs.user_monthly_cost,
        timeline.reimbursement_cycles,
        timeline.debt_aging,
        network.expense_circles,
        network.household_communities,
        network.debt_loops,
        network.creditor_rank,
        settlement.settlement_plan,
    ),
    "Changes": (
        batches.merge_entry_changes,
        batches.incremental_monthly_spending,
        wide_months.refresh_wide_months,
        history.entry_history,
        history.entry_version_history,
        history.entry_change_tracking,
        history.spending_restatements,
        delivery.change_delivery_report,
    ),
    "Streams": (
        ingest.stream_bronze_ingest,
        activities.stream_silver_activities,
        activities.stream_hourly_activity,
        activities.stream_entry_activity_match,
        balances.stream_user_balances,
        monitor.stream_dq_monitor,
    ),
    "Models": (
        categories.learn_item_categories,
        prices.estimate_missing_prices,
        forecast.forecast_user_spend,
        churn.predict_user_churn,
        segments.segment_users,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
# These jobs read from a database or two directories instead of a single source directory.
EXTERNAL_SOURCE_JOBS = (database.run_from_database, exports.diff_entry_exports)
COMMANDS = JOBS | {job.__name__: job for job in EXTERNAL_SOURCE_JOBS}
