WITH marked AS (
    SELECT *, activity_created_at - lag(activity_created_at) OVER (PARTITION BY username ORDER BY activity_created_at)
              > INTERVAL 30 MINUTE AS after_pause
    FROM ${user_timeline}
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY username ORDER BY activity_created_at) AS pauses
    FROM marked
)
SELECT username, min(activity_created_at) AS session_start, max(activity_created_at) AS session_end,
       count(*) AS activity_count, count(*) FILTER (is_creation) AS create_count
FROM numbered
GROUP BY username, pauses
