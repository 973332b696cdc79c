SELECT date_trunc('hour', activity_created_at) AS hour_start, count(*) AS activity_count,
       count(*) FILTER (is_visit) AS visit_count,
       count(*) FILTER (is_creation) AS create_count,
       count(*) FILTER (is_modification) AS modification_count
FROM ${activity_kinds}
WHERE activity_created_at IS NOT NULL
GROUP BY ALL
