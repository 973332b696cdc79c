WITH shares AS (
    SELECT paid_by, unnest(owed_by) AS member, round((CAST(price * 1000 AS BIGINT) // len(owed_by)) * 0.001, 2) AS share
    FROM ${merge_entry_changes}
    WHERE paid_by <> '' AND price IS NOT NULL AND len(owed_by) > 0
)
SELECT username, CAST(sum(amount) AS DECIMAL(20, 2)) AS net_balance
FROM (
    SELECT unnest([paid_by, member]) AS username, unnest([share, -share]) AS amount
    FROM shares
    WHERE member NOT IN ('', paid_by)
)
GROUP BY username
HAVING sum(amount) <> 0
