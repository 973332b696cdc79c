-- Each wide row with the pieces of its list and its sharing type.
SELECT *, string_split(regexp_replace(owed_by, '^\[|\]$', '', 'g'), ',') AS pieces,
       CASE WHEN owed_all THEN 'all-shared'
            WHEN len(pieces) = 1 OR (len(pieces) = 2 AND paid_by IN (pieces[1], pieces[2])) THEN 'one-on-one-shared'
            ELSE 'semi-shared' END AS expense_type
FROM ${denorm_wide}
