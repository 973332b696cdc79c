WITH changes AS (
    SELECT change_id, entry_id, changed_at, received_at, count(*) AS deliveries,
           date_sub('minute', changed_at, received_at) AS delay
    FROM entry_changes
    GROUP BY ALL
)
SELECT CAST(received_at AS DATE) AS received_on, count(*) AS change_count,
       CAST(sum(deliveries - 1) AS BIGINT) AS repeat_count, count(*) FILTER (delay >= 60) AS late_count,
       count(*) FILTER (EXISTS (
           FROM changes later
           WHERE later.entry_id = own.entry_id AND later.received_at < own.received_at
             AND (later.changed_at, later.change_id) > (own.changed_at, own.change_id)
       )) AS overtaken_count,
       max(delay) AS max_delay_minutes
FROM changes own
GROUP BY received_on
