WITH checked AS (
    SELECT table_name, count(*) AS run, count(*) FILTER (result <> 'SUCCESS') AS failed
    FROM ${dq_default_rules}
    GROUP BY ALL
),
written(table_name, row_count) AS (VALUES
    ('calendar_dim', (SELECT count(*) FROM ${calendar_dim})),
    ('silver_users', (SELECT count(*) FROM bronze_users)),
    ('silver_entries', (SELECT count(*) FROM bronze_entries)),
    ('silver_activities', (SELECT count(*) FROM ${silver_activities})),
    ('denorm_wide', (SELECT count(*) FROM ${denorm_wide} HAVING (SELECT sum(failed) FROM checked) = 0))
)
SELECT table_name, CASE WHEN failed > 0 THEN 'failed' WHEN row_count IS NULL THEN 'blocked' ELSE 'ok' END AS status,
       row_count, CAST(coalesce(run, 0) AS INTEGER) AS rules_run, CAST(coalesce(failed, 0) AS INTEGER) AS rules_failed
FROM written LEFT JOIN checked USING (table_name)
