WITH u AS (
    SELECT username, if(bool_or(admin), 'admin', 'regular') AS role FROM ${silver_users} GROUP BY ALL
),
a AS (
    SELECT username, count(*) AS actions, count(*) FILTER (is_creation) AS creations,
           count(*) FILTER (is_modification) AS modifications
    FROM ${activity_kinds}
    GROUP BY ALL
),
e AS (SELECT paid_by AS username, count(*) AS entries, sum(price) AS paid FROM ${silver_entries} GROUP BY ALL)
SELECT coalesce(role, 'unregistered') AS role, count(*) AS people,
       CAST(coalesce(sum(actions), 0) AS BIGINT) AS activity_count,
       CAST(coalesce(sum(creations), 0) AS BIGINT) AS create_count,
       CAST(coalesce(sum(modifications), 0) AS BIGINT) AS modification_count,
       CAST(coalesce(sum(entries), 0) AS BIGINT) AS entries_paid,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(20, 2)) AS total_paid
FROM u FULL JOIN a USING (username) FULL JOIN e USING (username)
WHERE username <> ''
GROUP BY 1
