WITH cells AS ${silver_cells},
rules AS (
    SELECT *, lower(target_table) AS table_name, string_split(lower(replace(target_column, ' ', '')), ',') AS names,
           CASE WHEN range_check THEN 'RANGE' WHEN type IN ('NULL', 'UNIQUE', 'DUPLICATE') THEN type END AS kind
    FROM dq_checks
    WHERE active AND target_schema = 'SILVER'
      AND target_table IN ('SILVER_USERS', 'SILVER_ENTRIES', 'SILVER_ACTIVITIES')
),
combinations AS (
    SELECT id, texts, count(*) AS copies
    FROM (
        SELECT id, record_id, list(text ORDER BY column_name) AS texts
        FROM (SELECT *, unnest(names) AS column_name FROM rules) JOIN cells USING (table_name, column_name)
        GROUP BY ALL
    )
    GROUP BY ALL
),
counts AS (
    SELECT id, sum(CASE kind
        WHEN 'NULL' THEN if(texts[1] IS NULL, copies, 0)
        WHEN 'UNIQUE' THEN if(texts[1] IS NULL, copies, copies - 1)
        WHEN 'DUPLICATE' THEN if(copies > 1, 1, 0)
        ELSE if(TRY_CAST(texts[1] AS DECIMAL(10, 2)) NOT BETWEEN lower_range AND upper_range, copies, 0) END) AS n
    FROM combinations JOIN rules USING (id)
    GROUP BY ALL
),
known AS (SELECT table_name, list(DISTINCT column_name) AS known_names FROM cells GROUP BY ALL)
SELECT id,
       CASE WHEN kind IS NULL THEN 'UNSUPPORTED_CHECK_TYPE'
            WHEN NOT list_has_all(known_names, names) OR (len(names) > 1 AND kind <> 'DUPLICATE')
                 OR (kind = 'RANGE' AND names <> ['price']) THEN 'INVALID_RULE'
            WHEN coalesce(n, 0) = 0 THEN 'SUCCESS'
            WHEN kind = 'UNIQUE' THEN 'UNIQUENESS_VIOLATION (' || n || ' duplicates)'
            WHEN kind = 'DUPLICATE' THEN 'DUPLICATE_ROWS (' || n || ' groups)'
            ELSE kind || '_VIOLATION (' || n || ' records)' END AS result,
       type || ' check on silver.' || table_name || '.' || target_column AS comments
FROM rules LEFT JOIN counts USING (id) LEFT JOIN known USING (table_name)
