SELECT username, year, month, week_of_month, count(DISTINCT date) AS active_days, count(*) AS activity_count,
       count(*) FILTER (is_creation) AS create_count,
       count(*) FILTER (is_visit) AS visit_count,
       count(*) FILTER (is_modification) AS modification_count
FROM ${activity_kinds} JOIN ${calendar_dim} USING (date)
GROUP BY ALL
