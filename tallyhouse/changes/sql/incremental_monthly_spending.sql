SELECT paid_by, strftime(date, '%Y-%m') AS year_month, count(*) AS entry_count,
       CAST(sum(price) AS DECIMAL(20, 2)) AS total_spending
FROM ${merge_entry_changes}
GROUP BY ALL
