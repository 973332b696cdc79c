-- Each top-level field of each document as bronze text. DuckDB respells fractions, so this serves
-- only the collections that hold none.
SELECT doc_id, collection, key AS field,
       replace(CASE
           WHEN CAST(value AS VARCHAR) IN ('null', 'false', '0', '[]', '{}') THEN ''
           WHEN CAST(value AS VARCHAR) = 'true' THEN 'True'
           ELSE value ->> '$'
       END, '''', '') AS text
FROM ${whole_documents} LEFT JOIN json_each(if(json_valid(body), body, '{}')) ON true
