WITH shares AS (SELECT * FROM ${explode_members} WHERE share > 0 AND date <= DATE '2025-11-30'),
repaid AS (SELECT creditor AS debtor, debtor AS creditor, sum(share) AS paid FROM shares GROUP BY ALL),
left_open AS (
    SELECT debtor, creditor, date, DATE '2025-11-30' - date AS age,
           least(share, sum(share) OVER oldest_first - coalesce(paid, 0)) AS amount
    FROM shares LEFT JOIN repaid USING (debtor, creditor)
    WINDOW oldest_first AS (PARTITION BY debtor, creditor ORDER BY date ROWS UNBOUNDED PRECEDING)
)
SELECT debtor, creditor, CAST(sum(amount) AS DECIMAL(20, 2)) AS outstanding,
       CAST(sum(if(age <= 30, amount, 0)) AS DECIMAL(20, 2)) AS days_0_30,
       CAST(sum(if(age BETWEEN 31 AND 90, amount, 0)) AS DECIMAL(20, 2)) AS days_31_90,
       CAST(sum(if(age > 90, amount, 0)) AS DECIMAL(20, 2)) AS days_over_90,
       min(date) AS oldest_open_date
FROM left_open
WHERE amount > 0
GROUP BY ALL
