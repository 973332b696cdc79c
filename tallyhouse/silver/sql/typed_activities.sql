SELECT username,
       CASE WHEN regexp_full_match(date, '\d\d?/\d\d?/\d\d')
            THEN CAST(try_strptime(date[:-3] || '20' || date[-2:], '%d/%m/%Y') AS DATE) END AS date,
       activity,
       CASE WHEN regexp_full_match(activity_created_at, '(0?[1-9]|1[0-2]):\d\d [AaPp][Mm] - \d\d?/\d\d?/\d\d')
            THEN try_strptime(
                upper(activity_created_at[:-3] || '20' || activity_created_at[-2:]), '%I:%M %p - %d/%m/%Y')
       END AS activity_created_at,
       created_at,
       created_by
FROM bronze_activities
