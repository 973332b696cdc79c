SELECT table_name, row_count, CAST(coalesce(total, 0) AS DECIMAL(20, 2)) AS control_total
FROM (
    SELECT 'spending_per_user_monthly', count(*), sum(total_spending) FROM ${spending_per_user_monthly}
    UNION ALL SELECT 'user_monthly_share', count(*), sum(user_monthly_spending) FROM ${user_monthly_share}
    UNION ALL SELECT 'user_entry_frequency', count(*), sum(entry_count) FROM ${user_entry_frequency}
) totals(table_name, row_count, total)
