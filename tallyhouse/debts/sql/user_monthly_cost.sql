WITH shares AS ${explode_members},
postings(username, date, paid, lent, borrowed) AS (
    SELECT paid_by, date, price, 0, 0 FROM ${silver_entries} WHERE paid_by <> '' AND price IS NOT NULL
    UNION ALL SELECT creditor, date, 0, share, 0 FROM shares
    UNION ALL SELECT debtor, date, 0, 0, share FROM shares
)
SELECT username, strftime(date, '%Y-%m') AS year_month, CAST(sum(paid) AS DECIMAL(20, 2)) AS paid,
       CAST(sum(lent) AS DECIMAL(20, 2)) AS lent, CAST(sum(borrowed) AS DECIMAL(20, 2)) AS borrowed,
       CAST(sum(paid - lent + borrowed) AS DECIMAL(20, 2)) AS cost
FROM postings
WHERE date IS NOT NULL
GROUP BY username, year_month
