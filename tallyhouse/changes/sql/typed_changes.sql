-- Each distinct change, with its day and price read.
SELECT DISTINCT entry_id, change_id, changed_at, op,
       CASE WHEN regexp_full_match(doc.date, '\d\d?/\d\d?/\d\d')
            THEN CAST(try_strptime(doc.date[:-3] || '20' || doc.date[-2:], '%d/%m/%Y') AS DATE) END AS date,
       doc.items, doc.paid_by,
       CASE WHEN regexp_full_match(doc.price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(round(TRY_CAST(doc.price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END AS price,
       doc.owed_all, doc.owed_by
FROM entry_changes
