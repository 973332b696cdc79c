SELECT table_name, row_count, CAST(coalesce(total, 0) AS DECIMAL(20, 2)) AS control_total
FROM (
    SELECT 'busiest_days', count(*), sum(activity_count) FROM ${busiest_days}
    UNION ALL SELECT 'user_engagement', count(*), sum(active_days) FROM ${user_engagement}
    UNION ALL SELECT 'user_activities', count(*), sum(modification_count) FROM ${user_activities}
) totals(table_name, row_count, total)
