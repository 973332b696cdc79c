-- Every value of the three bronze tables, less their audit columns.
SELECT 'bronze_users' AS table_name, column_name, text
FROM bronze_users UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (created_at, created_by))))
UNION ALL
SELECT 'bronze_entries', column_name, text
FROM bronze_entries UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (created_at, created_by))))
UNION ALL
SELECT 'bronze_activities', column_name, text
FROM bronze_activities UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (created_at, created_by))))
