WITH months AS (
    SELECT username, year_month,
           count(DISTINCT (date, items, price)) FILTER (
               username IS NOT NULL AND date IS NOT NULL AND items IS NOT NULL AND price IS NOT NULL) AS entry_count,
           CAST(sum(price) * 1000 AS BIGINT) // count(price) AS mean_in_thousandths,
           CAST(median(CAST(price * 1000 AS BIGINT)) AS BIGINT) AS median_in_thousandths
    FROM ${denorm_wide}
    GROUP BY ALL
)
SELECT username, year_month, entry_count,
       CAST(round(mean_in_thousandths * 0.001, 2) AS DECIMAL(10, 2)) AS avg_price,
       CAST(round(median_in_thousandths * 0.001, 2) AS DECIMAL(10, 2)) AS median_price
FROM months
