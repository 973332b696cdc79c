SELECT 'bronze_' || collection AS table_name, count AS row_count
FROM ${land_collections}
WHERE collection <> 'reminders'
