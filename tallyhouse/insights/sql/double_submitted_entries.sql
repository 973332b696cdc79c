WITH marked AS (
    SELECT *, lag(entry_created_at) OVER (PARTITION BY paid_by, label, price ORDER BY entry_created_at)
              < entry_created_at - INTERVAL 10 MINUTE AS after_pause
    FROM ${labelled_entries}
    WHERE paid_by <> '' AND price IS NOT NULL AND entry_created_at IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY paid_by, label, price ORDER BY entry_created_at) AS pauses
    FROM marked
)
SELECT paid_by, label, price, min(entry_created_at) AS first_at, max(entry_created_at) AS last_at,
       count(*) AS entry_count, CAST(sum(price) - price AS DECIMAL(20, 2)) AS excess_amount
FROM numbered
GROUP BY paid_by, label, price, pauses
HAVING count(*) > 1
