WITH days AS (
    SELECT paid_by, label, date, sum(price) AS paid,
           date - lag(date) OVER (PARTITION BY paid_by, label ORDER BY date) NOT BETWEEN 25 AND 35 AS breaks
    FROM ${labelled_entries}
    WHERE paid_by <> '' AND date IS NOT NULL
    GROUP BY paid_by, label, date
)
SELECT paid_by, label, min(date) AS first_date, max(date) AS last_date, count(*) AS occurrences,
       CAST(sum(paid) AS DECIMAL(20, 2)) AS total_price
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY paid_by, label ORDER BY date) AS series FROM days)
GROUP BY paid_by, label, series
HAVING count(*) >= 4
