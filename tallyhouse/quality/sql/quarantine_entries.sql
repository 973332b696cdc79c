SELECT date, items, paid_by, price, owed_by, entry_created_at, entry_created_by,
       if(row_number() OVER (PARTITION BY e) > 1, broken || [15], broken) AS failed_rules
FROM ${judged_entries} e
QUALIFY len(failed_rules) > 0
