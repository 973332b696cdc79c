-- Each expense with the built-in rules that it breaks by itself.
SELECT *, list_where([7, 8, 9, 10, 11, 12, 13, 14], [
    date IS NULL, items IS NULL, paid_by IS NULL, price IS NULL, owed_by IS NULL, entry_created_at IS NULL,
    entry_created_by IS NULL, coalesce(price NOT BETWEEN 0 AND 99999, false)
]) AS broken
FROM ${silver_entries}
