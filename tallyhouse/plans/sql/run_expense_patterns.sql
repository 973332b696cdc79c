SELECT table_name, row_count, CAST(coalesce(total, 0) AS DECIMAL(20, 2)) AS control_total
FROM (
    SELECT 'expense_stats', count(*), sum(total_amount) FROM ${expense_stats}
    UNION ALL SELECT 'expense_categories', count(*), sum(expense_count) FROM ${expense_categories}
    UNION ALL SELECT 'top_items', count(*), sum(frequency) FROM ${top_items}
) totals(table_name, row_count, total)
