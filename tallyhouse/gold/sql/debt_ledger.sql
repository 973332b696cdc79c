-- Shares are whole numbers of 10^-13.
WITH listed AS (
    SELECT paid_by, year_month, CAST(price * 100 AS HUGEINT) AS cents,
           string_split(regexp_replace(owed_by, '^\[|\]$', '', 'g'), ',') AS members
    FROM ${denorm_wide}
),
owed AS (
    SELECT trim(member, ' ') AS debtor, paid_by AS creditor, year_month,
           sum(sign(cents) * ((abs(cents) * 200000000000 + len(members)) // (2 * len(members)))) AS amount
    FROM listed, unnest(members) m(member)
    WHERE trim(member, ' ') <> paid_by
    GROUP BY ALL
)
SELECT o.debtor, o.creditor, o.year_month,
       CASE WHEN coalesce(o.amount, back.amount) IS NOT NULL THEN CAST(round(
           CAST((coalesce(o.amount, 0) - coalesce(back.amount, 0)) // 10000000000 AS BIGINT) * 0.001, 2
       ) AS DECIMAL(20, 2)) END AS net_balance
FROM owed o
LEFT JOIN owed back ON (back.debtor, back.creditor) = (o.creditor, o.debtor) AND back.year_month = o.year_month
