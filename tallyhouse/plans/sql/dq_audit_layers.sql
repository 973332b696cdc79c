WITH wide AS ${denorm_wide}, ledger AS ${debt_ledger},
counted(id, table_name, wording, violations) AS (VALUES
    (1, 'bronze_users', 'UNIQUENESS_VIOLATION (%d duplicates)', (SELECT count(*) - count(DISTINCT username) FROM bronze_users)),
    (2, 'bronze_activities', 'DUPLICATE_ROWS (%d groups)', (SELECT count(*) FROM (
        SELECT 1 FROM bronze_activities GROUP BY username, activity, activity_created_at, date HAVING count(*) > 1))),
    (3, 'denorm_wide', 'NULL_VIOLATION (%d records)', (SELECT count(*) FROM wide WHERE username IS NULL)),
    (4, 'denorm_wide', 'NULL_VIOLATION (%d records)', (SELECT count(*) FROM wide WHERE year_month IS NULL)),
    (5, 'denorm_wide', 'DUPLICATE_ROWS (%d groups)', (SELECT count(*) FROM (
        SELECT 1 FROM wide GROUP BY paid_by, entry_created_at, items, price HAVING count(*) > 1))),
    (6, 'debt_ledger', 'DUPLICATE_ROWS (%d groups)', (SELECT count(*) FROM (
        SELECT 1 FROM ledger GROUP BY debtor, creditor, year_month HAVING count(*) > 1))),
    (7, 'debt_ledger', 'NULL_VIOLATION (%d records)', (SELECT count(*) FROM ledger WHERE net_balance IS NULL)),
    (8, 'spending_per_user_monthly', 'RANGE_VIOLATION (%d records)',
        (SELECT count(*) FROM ${spending_per_user_monthly} WHERE total_spending < 0)),
    (9, 'user_monthly_share', 'RANGE_VIOLATION (%d records)',
        (SELECT count(*) FROM ${user_monthly_share} WHERE user_monthly_share NOT BETWEEN 0 AND 100)),
    (10, 'user_engagement', 'RANGE_VIOLATION (%d records)',
        (SELECT count(*) FROM ${user_engagement} WHERE active_days NOT BETWEEN 1 AND 7)),
    (11, 'user_activities', 'RANGE_VIOLATION (%d records)',
        (SELECT count(*) FROM ${user_activities} WHERE modification_ratio NOT BETWEEN 0 AND 1))
)
SELECT CAST(id AS BIGINT) AS id, table_name, if(violations = 0, 'SUCCESS', printf(wording, violations)) AS result,
       max(violations) OVER (PARTITION BY table_name) = 0 AS table_passed
FROM counted
