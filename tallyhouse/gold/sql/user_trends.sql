WITH months AS (
    SELECT s.username, s.year_month, s.total_spending AS spend,
           coalesce(sum(net_balance) FILTER (net_balance > 0), 0) AS credit,
           coalesce(sum(net_balance) FILTER (net_balance < 0), 0) AS debt
    FROM ${spending_per_user_monthly} s
    LEFT JOIN ${debt_ledger} l ON l.creditor = s.username AND l.year_month = s.year_month
    GROUP BY ALL
)
SELECT username, year_month,
       CAST(round((spend - lag(spend) OVER w) * 0.01, 2) AS DECIMAL(20, 2)) AS mom_net_spend_change,
       CAST(round((credit - lag(credit) OVER w) * 0.01, 2) AS DECIMAL(20, 2)) AS mom_net_credited_change,
       CAST(round((debt - lag(debt) OVER w) * 0.01, 2) AS DECIMAL(20, 2)) AS mom_net_debted_change
FROM months
WINDOW w AS (PARTITION BY username ORDER BY year_month NULLS FIRST)
QUALIFY mom_net_spend_change IS NOT NULL
