WITH timeline AS ${user_timeline},
creations AS (SELECT username, activity_created_at, count(*) AS creations FROM timeline WHERE is_creation GROUP BY ALL),
visits AS (SELECT DISTINCT username, activity_created_at AS last_visit_at FROM timeline WHERE is_visit)
SELECT c.*, last_visit_at, date_diff('minute', last_visit_at, activity_created_at) AS delay_minutes
FROM creations c ASOF LEFT JOIN visits v ON v.username = c.username AND activity_created_at >= last_visit_at
