-- DuckDB divides decimals as doubles, so exact quotients are taken on whole cents here and elsewhere.
WITH totals AS (
    SELECT *, sum(total_spending) OVER (PARTITION BY year_month) AS combined,
           CAST(total_spending * 100 AS HUGEINT) AS part, nullif(CAST(combined * 100 AS HUGEINT), 0) AS whole
    FROM ${spending_per_user_monthly}
)
SELECT username, year_month, total_spending AS user_monthly_spending,
       CAST(combined AS DECIMAL(20, 2)) AS monthly_total_combined,
       CAST(round(CAST(part * 100000 // whole AS DECIMAL(30, 0)) * 0.001, 2) AS DECIMAL(20, 2)) AS user_monthly_share
FROM totals
