WITH shares AS ${explode_members},
sides(username, lent, borrowed) AS (SELECT creditor, share, 0 FROM shares UNION ALL SELECT debtor, 0, share FROM shares)
SELECT username, CAST(sum(lent) AS DECIMAL(20, 2)) AS lent, CAST(sum(borrowed) AS DECIMAL(20, 2)) AS borrowed,
       CAST(sum(lent - borrowed) AS DECIMAL(20, 2)) AS net_balance, sum(lent - borrowed) > 0 AS is_creditor
FROM sides
GROUP BY username
