-- The activities that have a user and a time.
SELECT *, CAST(date_trunc('month', activity_created_at) AS DATE) AS month_start
FROM ${activity_kinds}
WHERE username <> '' AND activity_created_at IS NOT NULL
