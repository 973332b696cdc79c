WITH e AS ${silver_entries},
mentions(source, name) AS (
    SELECT 'paid_by', paid_by FROM e
    UNION ALL SELECT 'entry_created_by', entry_created_by FROM e
    UNION ALL SELECT 'owed_by', trim(unnest(string_split(regexp_replace(owed_by, '^\[|\]$', '', 'g'), ',')), ' ') FROM e
    UNION ALL SELECT 'activity', username FROM ${silver_activities}
),
unknown AS (
    SELECT source, name, count(*) AS reference_count
    FROM mentions ANTI JOIN bronze_users ON name = username
    WHERE name <> ''
    GROUP BY ALL
)
SELECT *, (SELECT min(username) FROM bronze_users WHERE lower(trim(username, ' ')) = lower(trim(name, ' ')))
           AS likely_username
FROM unknown
