SELECT coalesce(max(text) FILTER (field = 'username'), '') AS username,
       coalesce(max(text) FILTER (field = 'admin'), '') AS admin,
       coalesce(max(text) FILTER (field = 'created_at'), '') AS user_created_at
FROM ${field_texts}
WHERE collection = 'users'
GROUP BY doc_id
