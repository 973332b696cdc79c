WITH counts AS (
    SELECT name AS collection,
           (SELECT count(*) FROM ${whole_documents} WHERE collection = name) AS landed,
           (SELECT count(*) FROM source_docs WHERE collection = name) AS exported
    FROM (VALUES ('users'), ('entries'), ('activities'), ('reminders')) configured(name)
)
SELECT collection, if(landed > 0, 'success', 'skipped') AS status, landed AS count, exported - landed AS rejected
FROM counts
