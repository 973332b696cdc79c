SELECT category, keyword AS subcategory, count(*) AS item_count, CAST(sum(cost) AS DECIMAL(20, 2)) AS total_spent,
       CAST(round((CAST(sum(cost) * 1000 AS BIGINT) // count(*)) * 0.001, 2) AS DECIMAL(10, 2)) AS avg_price
FROM (SELECT item, round((CAST(price * 1000 AS BIGINT) // len(basket)) * 0.001, 2) AS cost FROM ${item_occurrences})
JOIN ${categorize_by_rules} USING (item)
WHERE cost IS NOT NULL
GROUP BY ALL
