SELECT trim(member, ' ') AS debtor, paid_by AS creditor, date, CAST(len(members) AS INTEGER) AS member_count,
       CAST(round((CAST(price * 1000 AS BIGINT) // len(members)) * 0.001, 2) AS DECIMAL(10, 2)) AS share
FROM (
    SELECT *, string_split(regexp_replace(owed_by, '^\[|\]$', '', 'g'), ',') AS members, unnest(members) AS member
    FROM ${silver_entries}
)
WHERE price IS NOT NULL AND paid_by <> '' AND debtor NOT IN ('', paid_by)
