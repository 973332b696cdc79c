WITH u AS ${silver_users}, e AS ${silver_entries},
-- Cleaning removes repeated activities, so their texts are read here once more.
a AS (
    SELECT regexp_full_match(date, '\d\d?/\d\d?/\d\d')
               AND try_strptime(date[:-3] || '20' || date[-2:], '%d/%m/%Y') IS NOT NULL AS has_date,
           regexp_full_match(stamp, '(0?[1-9]|1[0-2]):\d\d [AP]M - \d\d?/\d\d?/\d\d')
               AND try_strptime(stamp[:-3] || '20' || stamp[-2:], '%I:%M %p - %d/%m/%Y') IS NOT NULL AS has_time
    FROM (SELECT date, upper(activity_created_at) AS stamp FROM bronze_activities)
),
readable(table_name, column_name, n) AS (VALUES
    ('bronze_users', 'admin', (SELECT count(admin) FROM u) - (SELECT count(*) FROM bronze_users WHERE admin = '')),
    ('bronze_users', 'user_created_at', (SELECT count(user_created_at) FROM u)),
    ('bronze_entries', 'date', (SELECT count(date) FROM e)),
    ('bronze_entries', 'entry_created_at', (SELECT count(entry_created_at) FROM e)),
    ('bronze_entries', 'updated_at', (SELECT count(entry_updated_at) FROM e)),
    ('bronze_entries', 'price', (SELECT count(price) FROM e)),
    ('bronze_entries', 'owed_all',
     (SELECT count(owed_all) FROM e) - (SELECT count(*) FROM bronze_entries WHERE owed_all IS NULL)),
    ('bronze_activities', 'date', (SELECT count(*) FROM a WHERE has_date)),
    ('bronze_activities', 'activity_created_at', (SELECT count(*) FROM a WHERE has_time))
)
SELECT table_name, column_name,
       count(cells.column_name) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (text = '') AS blank_count,
       any_value(n) AS readable_count,
       count(*) FILTER (text <> '') - any_value(n) AS unreadable_count
FROM readable LEFT JOIN ${bronze_cells} cells USING (table_name, column_name)
GROUP BY 1, 2
