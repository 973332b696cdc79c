WITH queues AS (
    SELECT circle_id, username, net_balance,
           sum(abs(net_balance)) OVER (
               PARTITION BY circle_id, sign(net_balance) ORDER BY abs(net_balance) DESC, username) AS upto,
           upto - abs(net_balance) AS since
    FROM ${user_debt_positions} JOIN ${expense_circles} USING (username)
)
SELECT circle_id, payer.username AS payer, payee.username AS payee,
       CAST(least(payer.upto, payee.upto) - greatest(payer.since, payee.since) AS DECIMAL(20, 2)) AS amount
FROM queues payer JOIN queues payee USING (circle_id)
WHERE payer.net_balance < 0 AND payee.net_balance > 0 AND amount > 0
