SELECT CASE WHEN price IS NULL OR price >= 500 THEN 'Huge' WHEN price >= 300 THEN 'Big'
            WHEN price >= 200 THEN 'Moderate' WHEN price >= 100 THEN 'Standard' ELSE 'Small' END AS expense_category,
       year, month, week_of_month,
       count(*) AS expense_count, min(price) AS min_expense,
       sum(price) / nullif(count(price), 0) AS average_expense, max(price) AS max_expense
FROM ${denorm_wide}
GROUP BY ALL
