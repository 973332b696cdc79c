-- The numbers that approx_active_users estimates.
WITH active AS (SELECT DISTINCT username, CAST(activity_created_at AS DATE) AS day FROM ${user_timeline})
SELECT d.day AS date,
       count(DISTINCT username) FILTER (a.day = d.day) AS users_1_day,
       count(DISTINCT username) FILTER (a.day > d.day - 7) AS users_7_days,
       count(DISTINCT username) AS users_30_days
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY 1
