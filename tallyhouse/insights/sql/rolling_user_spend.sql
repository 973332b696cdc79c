SELECT paid_by, date, CAST(sum(price) AS DECIMAL(20, 2)) AS day_total,
       CAST(sum(sum(price)) OVER (w RANGE INTERVAL 29 DAY PRECEDING) AS DECIMAL(20, 2)) AS total_30_days,
       CAST(sum(sum(price)) OVER w AS DECIMAL(20, 2)) AS running_total
FROM ${silver_entries}
WHERE paid_by <> '' AND date IS NOT NULL AND price IS NOT NULL
GROUP BY paid_by, date
WINDOW w AS (PARTITION BY paid_by ORDER BY date)
