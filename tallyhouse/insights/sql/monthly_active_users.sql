WITH active AS (SELECT DISTINCT username, month_start FROM ${user_timeline}),
months AS (
    SELECT month_start, count(*) AS active_users, count(*) FILTER (last_seen IS NULL) AS new_users,
           count(*) FILTER (last_seen = month_start - INTERVAL 1 MONTH) AS retained_users
    FROM (SELECT *, lag(month_start) OVER (PARTITION BY username ORDER BY month_start) AS last_seen FROM active)
    GROUP BY month_start
)
SELECT strftime(m.month_start, '%Y-%m') AS year_month, m.active_users, m.new_users, m.retained_users,
       m.retained_users / earlier.active_users AS retention_rate
FROM months m LEFT JOIN months earlier ON earlier.month_start = m.month_start - INTERVAL 1 MONTH
