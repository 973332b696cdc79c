SELECT DISTINCT * EXCLUDE (created_at, created_by) FROM ${typed_activities}
