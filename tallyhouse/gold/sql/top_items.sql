SELECT expense_final_category, CAST(sum(frequency) AS BIGINT) AS frequency,
       list(item ORDER BY item) AS original_phrasings
FROM ${item_phrasings}
GROUP BY ALL
