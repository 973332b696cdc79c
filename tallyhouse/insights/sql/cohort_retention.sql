WITH cohorts AS (
    SELECT username, date_trunc('month', min(user_created_at)) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM ${silver_users}
    WHERE username <> '' AND user_created_at IS NOT NULL
    GROUP BY username
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, month_start) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT username) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN ${user_timeline} USING (username)
WHERE month_start >= cohort
GROUP BY 1, 2, 3
