WITH counts(table_name, day, row_count) AS (
    SELECT 'silver_entries', CAST(entry_created_at AS DATE), count(*) FROM ${silver_entries} GROUP BY ALL
    UNION ALL
    SELECT 'silver_activities', CAST(activity_created_at AS DATE), count(*) FROM ${silver_activities} GROUP BY ALL
),
ending AS (SELECT max(day) AS last_day FROM counts WHERE day <= current_date),
days AS (
    SELECT table_name, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT table_name, min(day) AS first_day FROM counts GROUP BY ALL), ending
    UNION
    SELECT table_name, day FROM counts WHERE day IS NOT NULL
),
compared AS (
    SELECT days.table_name, date, row_count
    FROM days JOIN counts ON counts.table_name = days.table_name AND day < date AND dayofweek(day) = dayofweek(date)
    QUALIFY row_number() OVER (PARTITION BY days.table_name, date ORDER BY day DESC) <= 4
),
usual AS (SELECT table_name, date, median(row_count) AS usual_count FROM compared GROUP BY ALL HAVING count(*) >= 3)
SELECT days.table_name, date, coalesce(own.row_count, 0) AS row_count, usual_count,
       CASE WHEN coalesce(date > (FROM ending), true) THEN 'future'
            WHEN usual_count IS NULL THEN 'no_history'
            WHEN own.row_count IS NULL THEN 'missing'
            WHEN own.row_count < usual_count / 2 THEN 'low'
            WHEN own.row_count > usual_count * 2 THEN 'high'
            ELSE 'ok' END AS status
FROM days LEFT JOIN usual USING (table_name, date)
LEFT JOIN counts own ON own.table_name = days.table_name AND own.day = date
