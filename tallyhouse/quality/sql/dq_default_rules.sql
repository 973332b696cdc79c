WITH u AS ${silver_users}, e AS ${silver_entries}, a AS ${silver_activities},
counts(id, n) AS (VALUES
    (1, (SELECT count(*) FROM u WHERE username IS NULL)),
    (2, (SELECT count(*) - count(DISTINCT username) FROM u)),
    (3, (SELECT count(*) FROM (SELECT username FROM u GROUP BY ALL HAVING count(*) > 1))),
    (4, (SELECT count(*) FROM u WHERE username IS NULL)),
    (5, (SELECT count(*) FROM u WHERE admin IS NULL)),
    (6, (SELECT count(*) FROM u WHERE user_created_at IS NULL)),
    (7, (SELECT count(*) FROM e WHERE date IS NULL)),
    (8, (SELECT count(*) FROM e WHERE items IS NULL)),
    (9, (SELECT count(*) FROM e WHERE paid_by IS NULL)),
    (10, (SELECT count(*) FROM e WHERE price IS NULL)),
    (11, (SELECT count(*) FROM e WHERE owed_by IS NULL)),
    (12, (SELECT count(*) FROM e WHERE entry_created_at IS NULL)),
    (13, (SELECT count(*) FROM e WHERE entry_created_by IS NULL)),
    (14, (SELECT count(*) FROM e WHERE price NOT BETWEEN 0 AND 99999)),
    (15, (SELECT count(*) FROM (SELECT *, count(*) AS copies FROM e GROUP BY ALL) WHERE copies > 1)),
    (16, (SELECT count(*) FROM a WHERE username IS NULL)),
    (17, (SELECT count(*) FROM a WHERE date IS NULL)),
    (18, (SELECT count(*) FROM a WHERE activity IS NULL)),
    (19, (SELECT count(*) FROM a WHERE activity_created_at IS NULL))
)
SELECT CAST(id AS BIGINT) AS id,
       CASE WHEN id <= 6 THEN 'silver_users' WHEN id <= 15 THEN 'silver_entries' ELSE 'silver_activities' END
           AS table_name,
       CASE WHEN n = 0 THEN 'SUCCESS'
            WHEN id = 2 THEN 'UNIQUENESS_VIOLATION (' || n || ' duplicates)'
            WHEN id IN (3, 15) THEN 'DUPLICATE_ROWS (' || n || ' groups)'
            ELSE if(id = 14, 'RANGE', 'NULL') || '_VIOLATION (' || n || ' records)' END AS result
FROM counts
