SELECT expense_type, year_month, min(price) AS min_amount,
       CAST(round((CAST(sum(price) * 1000 AS BIGINT) // count(price)) * 0.001, 2) AS DECIMAL(10, 2)) AS avg_amount,
       max(price) AS max_amount, CAST(sum(price) AS DECIMAL(20, 2)) AS total_amount, count(*) AS no_of_entries
FROM ${expense_types}
GROUP BY ALL
