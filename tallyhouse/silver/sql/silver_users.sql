SELECT * EXCLUDE (created_at, created_by) FROM ${typed_users}
