WITH purchases AS (
    SELECT *, row_number() OVER (ORDER BY items, username, activity_created_at) AS purchase
    FROM (SELECT DISTINCT items, username, activity_created_at FROM ${denorm_wide})
),
bought AS (
    SELECT purchase, username IS NOT NULL AND activity_created_at IS NOT NULL AS is_attributed, item, category
    FROM (SELECT *, unnest(basket) AS item FROM purchases JOIN ${baskets} USING (items))
    JOIN ${categorize_by_rules} USING (item)
),
leaders AS (
    SELECT purchase, category AS leader FROM bought WHERE is_attributed AND category <> 'other'
    GROUP BY purchase, category
    QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY count(*) DESC, category) = 1
)
SELECT coalesce(leader, 'other') AS expense_final_category, item, count(DISTINCT purchase) AS frequency
FROM bought LEFT JOIN leaders USING (purchase)
GROUP BY ALL
