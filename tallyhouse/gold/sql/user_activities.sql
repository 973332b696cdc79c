SELECT username,
       coalesce(['Morning', 'Morning', 'Afternoon'][hour(activity_created_at) // 6 + 1], 'Night') AS time_of_the_day,
       count(*) AS activity_count,
       count(*) FILTER (is_creation) AS create_count,
       count(*) FILTER (is_visit) AS visit_count,
       count(*) FILTER (is_modification) AS modification_count,
       modification_count / activity_count AS modification_ratio
FROM ${activity_kinds} JOIN ${calendar_dim} USING (date)
GROUP BY 1, 2
