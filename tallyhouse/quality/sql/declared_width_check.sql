SELECT table_name, column_name, declared_width, CAST(max(length(text)) AS INTEGER) AS max_length,
       count(*) FILTER (length(text) > declared_width) AS too_long_count
FROM (
    SELECT *, CASE WHEN column_name = 'admin' THEN 5 WHEN column_name IN ('items', 'owed_by') THEN 100
                   WHEN column_name IN ('notes', 'activity') THEN 250 WHEN column_name = 'previous_versions' THEN 2500
                   ELSE 25 END AS declared_width
    FROM ${bronze_cells}
)
GROUP BY 1, 2, 3
