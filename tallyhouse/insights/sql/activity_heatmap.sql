SELECT CAST(cell // 24 + 1 AS INTEGER) AS day_of_week, CAST(cell % 24 AS INTEGER) AS hour,
       cell // 24 IN (0, 6) AS is_weekend,
       count(activity_created_at) AS activity_count, count(*) FILTER (is_creation) AS create_count,
       count(DISTINCT nullif(username, '')) AS unique_users
FROM range(168) cells(cell)
LEFT JOIN ${activity_kinds} ON dayofweek(activity_created_at) * 24 + hour(activity_created_at) = cell
GROUP BY cell
