SELECT CASE WHEN regexp_full_match(date, '\d\d?/\d\d?/\d\d')
            THEN CAST(try_strptime(date[:-3] || '20' || date[-2:], '%d/%m/%Y') AS DATE) END AS date,
       items,
       paid_by,
       notes,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(round(TRY_CAST(price AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END AS price,
       CASE WHEN regexp_full_match(updated_at, '((0?[1-9]|1[0-2]):\d\d [AP]M - )?\d\d?/\d\d?/\d\d')
            THEN try_strptime(updated_at[:-3] || '20' || updated_at[-2:], ['%I:%M %p - %d/%m/%Y', '%d/%m/%Y'])
       END AS entry_updated_at,
       CASE WHEN owed_all IS NULL THEN false
            WHEN lower(trim(owed_all, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(owed_all, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS owed_all,
       owed_by,
       previous_versions,
       CASE WHEN regexp_full_match(entry_created_at, '(0?[1-9]|1[0-2]):\d\d [AaPp][Mm] - \d\d?/\d\d?/\d\d')
            THEN try_strptime(upper(entry_created_at[:-3] || '20' || entry_created_at[-2:]), '%I:%M %p - %d/%m/%Y')
       END AS entry_created_at,
       entry_created_by,
       created_at,
       created_by
FROM bronze_entries
