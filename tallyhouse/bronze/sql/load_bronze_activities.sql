SELECT coalesce(max(text) FILTER (field = 'username'), '') AS username,
       coalesce(max(text) FILTER (field = 'activity'), '') AS activity,
       coalesce(max(text) FILTER (field = 'created_at'), '') AS activity_created_at,
       coalesce(max(text) FILTER (field = 'date'), '') AS date
FROM ${field_texts}
WHERE collection = 'activities'
GROUP BY doc_id
