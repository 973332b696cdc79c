SELECT username, year_month, CAST(sum(price) AS DECIMAL(20, 2)) AS total_spending FROM ${denorm_wide} GROUP BY ALL
