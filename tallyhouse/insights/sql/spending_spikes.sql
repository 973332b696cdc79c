WITH months AS (
    SELECT paid_by, date_trunc('month', date) AS month_start, sum(price) AS spent
    FROM ${silver_entries}
    WHERE paid_by <> '' AND date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT m.paid_by, strftime(m.month_start, '%Y-%m') AS year_month, CAST(m.spent AS DECIMAL(20, 2)) AS total_spending,
       CAST(sum(earlier.spent) AS DECIMAL(20, 2)) AS previous_total, 3 * m.spent / previous_total AS ratio
FROM months m
JOIN months earlier
  ON earlier.paid_by = m.paid_by AND date_diff('month', earlier.month_start, m.month_start) BETWEEN 1 AND 3
GROUP BY m.paid_by, m.month_start, m.spent
HAVING count(*) = 3 AND previous_total > 0 AND 3 * m.spent > 2 * previous_total
