WITH documents AS (
    SELECT doc_id,
           if(json_valid(body), json_extract(body, '$.previous_versions[*]') || [CAST(body AS JSON)], []) AS versions
    FROM ${whole_documents}
    WHERE collection = 'entries'
),
versions AS (
    SELECT doc_id, generate_subscripts(versions, 1) AS version_no, len(versions) AS last_no,
           unnest(versions) ->> '$.items' AS items, unnest(versions) ->> '$.price' AS price_text
    FROM documents
    WHERE len(versions) > 1
)
SELECT doc_id, CAST(version_no AS INTEGER) AS version_no, version_no = last_no AS is_current, items,
       CASE WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(round(TRY_CAST(price_text AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END AS price,
       CAST(price - lag(price) OVER (PARTITION BY doc_id ORDER BY version_no) AS DECIMAL(20, 2)) AS price_change
FROM versions
