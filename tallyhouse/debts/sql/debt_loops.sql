WITH RECURSIVE debts AS (SELECT debtor, creditor FROM ${signed_shares} GROUP BY ALL HAVING sum(share) > 0),
reached(username, other) AS (
    SELECT name, name FROM (SELECT unnest([debtor, creditor]) AS name FROM debts)
    UNION
    SELECT username, creditor FROM reached JOIN debts ON debtor = other
)
SELECT username, min(other) AS loop_id, count(*) AS loop_size
FROM (SELECT username, other FROM reached INTERSECT SELECT other, username FROM reached)
GROUP BY ALL
