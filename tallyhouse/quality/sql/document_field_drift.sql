WITH documents AS ${whole_documents},
fields AS (
    SELECT doc_id, collection, key AS field, arg_max(type, id) AS type
    FROM documents, json_each(if(json_valid(body), body, '{}'))
    WHERE key NOT IN ('_id', 'password')
    GROUP BY ALL
),
counts AS (
    SELECT collection, field,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS doc_count
    FROM fields
    GROUP BY ALL
)
SELECT counts.*, CAST(total - sum(doc_count) OVER (PARTITION BY collection, field) AS BIGINT) AS missing_count
FROM counts JOIN (SELECT collection, count(*) AS total FROM documents GROUP BY ALL) USING (collection)
