SELECT expense_type, count(*) AS entry_count, avg(people) AS avg_users_involved,
       CAST(max(people) AS INTEGER) AS max_users_involved, CAST(sum(price) AS DECIMAL(20, 2)) AS total_amount
FROM (
    SELECT *, len(list_distinct([nullif(trim(name, ' '), '') FOR name IN coalesce(pieces, []) || [paid_by]])) AS people
    FROM ${expense_types}
)
GROUP BY ALL
