SELECT username,
       CASE WHEN admin = '' THEN false
            WHEN lower(trim(admin, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(admin, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS admin,
       CASE WHEN regexp_full_match(user_created_at, '\d\d?/\d\d?/\d\d (0?[1-9]|1[0-2]):\d\d [AaPp][Mm]')
            THEN try_strptime(upper(regexp_replace(user_created_at, '/(\d\d) ', '/20\1 ')), '%d/%m/%Y %I:%M %p')
       END AS user_created_at,
       created_at,
       created_by
FROM bronze_users
