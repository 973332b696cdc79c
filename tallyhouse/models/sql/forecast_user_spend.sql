WITH spent AS (
    SELECT paid_by, date_diff('month', DATE '2024-11-01', date) AS month_no, sum(price) AS amount
    FROM ${silver_entries}
    WHERE date BETWEEN DATE '2024-12-01' AND DATE '2025-11-30' AND price BETWEEN 0 AND 99999 AND paid_by <> ''
    GROUP BY ALL
),
lines AS (
    SELECT paid_by, count(amount) AS active_months, regr_slope(coalesce(amount, 0), month_no) AS slope,
           regr_intercept(coalesce(amount, 0), month_no) AS intercept
    FROM (SELECT paid_by, unnest(range(1, 13)) AS month_no FROM (SELECT DISTINCT paid_by FROM spent))
    LEFT JOIN spent USING (paid_by, month_no)
    GROUP BY ALL
)
SELECT paid_by, CAST(active_months AS INTEGER) AS active_months, round(slope, 4) AS monthly_trend,
       round(greatest(intercept + 13 * slope, 0), 4) AS forecast
FROM lines
