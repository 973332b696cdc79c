WITH log AS (
    SELECT username, activity_created_at, activity,
           lower(trim(activity[strpos(activity, ' for ') + 5:], ' ')) AS subject
    FROM ${silver_activities}
    WHERE contains(activity, ' for ') AND username IS NOT NULL AND activity_created_at IS NOT NULL
)
SELECT DISTINCT username, activity_created_at, subject,
       EXISTS (
           SELECT 1 FROM log d
           WHERE starts_with(d.activity, 'deleted ') AND d.username = c.username AND d.subject = c.subject
             AND d.activity_created_at >= c.activity_created_at
       ) AS later_deleted
FROM log c
ANTI JOIN ${silver_entries} e
  ON entry_created_by = username AND entry_created_at = activity_created_at AND lower(trim(items, ' ')) = subject
WHERE starts_with(activity, 'created ')
