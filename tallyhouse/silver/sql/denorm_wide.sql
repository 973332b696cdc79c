WITH log AS ${activity_subjects},
early AS (
    SELECT e.*, a.date AS activity_date, a.activity, a.activity_created_at
    FROM ${silver_entries} e
    LEFT JOIN log a
      ON a.username = e.paid_by AND a.subject = lower(trim(e.items, ' ')) AND a.activity_created_at = e.entry_created_at
    WHERE e.date < (SELECT coalesce(min(date), DATE '2024-09-01') FROM log)
),
pairs AS (SELECT * FROM ${logged_entries} UNION SELECT * FROM early)
SELECT u.username, p.date, items, paid_by, notes, price, owed_all, owed_by, previous_versions, entry_updated_at,
       entry_created_at, activity, activity_created_at, admin, user_created_at, c.* EXCLUDE (date)
FROM pairs p
LEFT JOIN (SELECT DISTINCT * FROM ${silver_users}) u ON u.username = p.paid_by
LEFT JOIN ${calendar_dim} c ON c.date = p.date
