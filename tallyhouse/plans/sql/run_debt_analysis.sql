SELECT table_name, row_count, CAST(coalesce(total, 0) AS DECIMAL(20, 2)) AS control_total
FROM (
    SELECT 'debt_ledger', count(*), sum(net_balance) FROM ${debt_ledger}
    UNION ALL SELECT 'user_net_balances', count(*), sum(net_balance) FROM ${user_net_balances}
    UNION ALL SELECT 'user_trends', count(*), sum(mom_net_spend_change) FROM ${user_trends}
) totals(table_name, row_count, total)
