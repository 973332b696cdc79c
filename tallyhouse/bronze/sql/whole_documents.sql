-- The exported rows whose body is one whole JSON object.
SELECT * FROM source_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
