SELECT change_id, entry_id,
       CAST(row_number() OVER (PARTITION BY entry_id ORDER BY changed_at, change_id) AS INTEGER) AS version_no,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, paid_by, price
FROM (
    SELECT *, lead(changed_at) OVER (PARTITION BY entry_id ORDER BY changed_at, change_id) AS valid_to
    FROM ${typed_changes}
)
WHERE op <> 'delete'
