-- Each expense with each activity that logged its last action.
SELECT e.*, a.date AS activity_date, a.activity, a.activity_created_at
FROM ${silver_entries} e
JOIN ${activity_subjects} a
  ON a.username = e.paid_by
 AND a.subject = lower(trim(e.items, ' '))
 AND a.activity_created_at = coalesce(e.entry_updated_at, e.entry_created_at)
WHERE contains(lower(a.activity), if(e.entry_updated_at IS NULL, 'created', 'updated'))
