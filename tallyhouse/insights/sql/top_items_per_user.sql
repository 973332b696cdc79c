SELECT paid_by, category,
       CAST(row_number() OVER (PARTITION BY paid_by, category ORDER BY count(*) DESC, item) AS INTEGER) AS item_rank,
       item, count(*) AS frequency
FROM ${item_occurrences} JOIN ${categorize_by_rules} USING (item)
WHERE paid_by <> ''
GROUP BY paid_by, category, item
QUALIFY item_rank <= 3
