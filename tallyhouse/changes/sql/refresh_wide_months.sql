SELECT year_month, count(*) AS row_count, CAST(sum(price) AS DECIMAL(20, 2)) AS total_price,
       count(*) FILTER (entry_created_at >= TIMESTAMP '2025-11-01') AS added_rows, added_rows > 0 AS rewritten
FROM ${denorm_wide}
GROUP BY year_month
