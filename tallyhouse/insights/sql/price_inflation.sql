WITH months AS (
    SELECT label, date_trunc('month', date) AS month_start, count(*) AS bought, median(CAST(price AS DOUBLE)) AS price
    FROM ${labelled_entries}
    WHERE price > 0 AND price <= 99999
    GROUP BY ALL
    HAVING bought >= 3
),
compared AS (
    SELECT m.month_start, least(m.bought, earlier.bought) AS weight, m.price / earlier.price AS ratio
    FROM months m
    JOIN months earlier ON earlier.label = m.label AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT strftime(month_start, '%Y-%m') AS year_month, count(*) AS wordings, CAST(sum(weight) AS BIGINT) AS purchases,
       exp(sum(weight * ln(ratio)) / sum(weight)) - 1 AS price_change
FROM compared
GROUP BY month_start
