WITH RECURSIVE links AS (SELECT DISTINCT debtor, creditor FROM ${signed_shares}),
reached(username, other) AS (
    SELECT debtor, debtor FROM links
    UNION
    SELECT username, creditor FROM reached JOIN links ON debtor = other
)
SELECT username, min(other) AS circle_id, count(*) AS circle_size FROM reached GROUP BY ALL
