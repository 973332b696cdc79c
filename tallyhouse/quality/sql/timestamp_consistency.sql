WITH e AS (
    SELECT *, (SELECT min(user_created_at) FROM ${silver_users} WHERE username = entry_created_by) AS signed_up_at
    FROM ${silver_entries}
)
SELECT 'updated_before_created' AS check_name, count(broken) AS rows_checked, count(*) FILTER (broken) AS violations
FROM (SELECT entry_updated_at < entry_created_at AS broken FROM e)
UNION ALL
SELECT 'dated_after_created', count(broken), count(*) FILTER (broken)
FROM (SELECT date > CAST(entry_created_at AS DATE) AS broken FROM e)
UNION ALL
SELECT 'created_before_signup', count(broken), count(*) FILTER (broken)
FROM (SELECT entry_created_at < signed_up_at AS broken FROM e)
UNION ALL
SELECT 'activity_day_mismatch', count(broken), count(*) FILTER (broken)
FROM (SELECT date <> CAST(activity_created_at AS DATE) AS broken FROM ${silver_activities})
