SELECT collection, count AS loaded, rejected,
       (SELECT count(DISTINCT nullif(text, '')) FROM ${field_texts} f
        WHERE f.collection = c.collection AND field = if(c.collection = 'entries', 'paid_by', 'username'))
           AS distinct_users
FROM ${land_collections} c
WHERE collection <> 'reminders'
