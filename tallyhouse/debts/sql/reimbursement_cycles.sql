WITH balances AS (
    SELECT debtor, creditor, date, sum(sum(share)) OVER (PARTITION BY debtor, creditor ORDER BY date) AS balance
    FROM ${signed_shares}
    WHERE date IS NOT NULL
    GROUP BY debtor, creditor, date
)
SELECT debtor, creditor, min(date) AS opened_on, closed_on, CAST(max(balance) AS DECIMAL(20, 2)) AS peak_balance
FROM (
    SELECT *, min(date) FILTER (balance <= 0) OVER (PARTITION BY debtor, creditor ORDER BY date DESC) AS closed_on
    FROM balances
)
WHERE balance > 0
GROUP BY debtor, creditor, closed_on
