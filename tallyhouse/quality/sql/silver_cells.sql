-- Every value of the three cleaned tables as text, audit columns included, so that rules can name their columns.
WITH first_loaded AS (
    FROM ${typed_activities}
    QUALIFY row_number() OVER (
        PARTITION BY username, date, activity, activity_created_at ORDER BY created_at, created_by) = 1
),
records AS (
    SELECT *, row_number() OVER (ORDER BY table_name, record) AS record_id
    FROM (
        SELECT 'silver_users' AS table_name, to_json(t) AS record FROM ${typed_users} t
        UNION ALL SELECT 'silver_entries', to_json(t) FROM ${typed_entries} t
        UNION ALL SELECT 'silver_activities', to_json(t) FROM first_loaded t
    )
)
SELECT table_name, record_id, key AS column_name, value ->> '$' AS text FROM records, json_each(record)
