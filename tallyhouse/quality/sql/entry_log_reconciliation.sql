WITH log AS ${activity_subjects},
judged AS (
    SELECT date, price,
           coalesce(date < (SELECT coalesce(min(date), DATE '2024-09-01') FROM log), false) AS early,
           EXISTS (
               SELECT 1 FROM log a
               WHERE a.username = e.paid_by AND a.subject = lower(trim(e.items, ' '))
                 AND a.activity_created_at = coalesce(e.entry_updated_at, e.entry_created_at)
                 AND contains(lower(a.activity), if(e.entry_updated_at IS NULL, 'created', 'updated'))
           ) AS is_logged
    FROM ${silver_entries} e
)
SELECT strftime(date, '%Y-%m') AS year_month,
       if(is_logged, if(early, 'both', 'logged'), if(early, 'early', 'dropped')) AS status,
       count(*) AS entry_count, CAST(sum(price) AS DECIMAL(20, 2)) AS total_price
FROM judged
GROUP BY ALL
