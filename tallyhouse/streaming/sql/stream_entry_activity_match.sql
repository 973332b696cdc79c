SELECT DISTINCT paid_by, activity_created_at AS matched_at, if(entry_updated_at IS NULL, 'created', 'updated') AS kind,
       items, price, activity
FROM ${logged_entries}
