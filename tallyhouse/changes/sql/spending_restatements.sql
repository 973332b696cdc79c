WITH changes AS ${typed_changes},
months AS (SELECT DISTINCT last_day(date) AS closing_day FROM changes),
latest_at_close AS (
    FROM months JOIN changes ON CAST(changed_at AS DATE) <= closing_day
    QUALIFY row_number() OVER (PARTITION BY closing_day, entry_id ORDER BY changed_at DESC, change_id DESC) = 1
),
states(date, price, is_now) AS (
    SELECT date, price, false FROM latest_at_close WHERE op <> 'delete' AND last_day(date) = closing_day
    UNION ALL
    SELECT date, price, true FROM ${merge_entry_changes} WHERE date IS NOT NULL
)
SELECT strftime(date, '%Y-%m') AS year_month,
       count(*) FILTER (NOT is_now) AS entries_at_close,
       CAST(coalesce(sum(price) FILTER (NOT is_now), 0) AS DECIMAL(20, 2)) AS total_at_close,
       count(*) FILTER (is_now) AS entries_now,
       CAST(coalesce(sum(price) FILTER (is_now), 0) AS DECIMAL(20, 2)) AS total_now,
       CAST(total_now - total_at_close AS DECIMAL(20, 2)) AS restated_by
FROM states
GROUP BY year_month
