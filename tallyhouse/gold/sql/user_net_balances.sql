SELECT creditor AS username, year_month, CAST(sum(net_balance) AS DECIMAL(20, 2)) AS net_balance
FROM ${debt_ledger}
GROUP BY ALL
