WITH periods AS (
    SELECT username, price, is_weekend, unnest(['month', 'quarter', 'year', 'all']) AS level,
           unnest([year_month, year_quarter, CAST(year AS VARCHAR), 'all']) AS period
    FROM ${denorm_wide}
    WHERE year_month IS NOT NULL
)
SELECT level, period, count(*) AS entry_count, count(DISTINCT username) AS payers,
       CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS total_spending,
       CAST(coalesce(sum(price) FILTER (is_weekend), 0) AS DECIMAL(20, 2)) AS weekend_spending
FROM periods
GROUP BY ALL
