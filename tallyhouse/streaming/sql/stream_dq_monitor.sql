SELECT created_on, rule_id, count(*) AS violations, rows_checked
FROM (
    SELECT created_on, rows_checked, unnest(broken) AS rule_id
    FROM (
        SELECT broken, CAST(entry_created_at AS DATE) AS created_on,
               count(*) OVER (PARTITION BY created_on) AS rows_checked
        FROM ${judged_entries}
    )
)
GROUP BY ALL
