-- Amounts are whole numbers of 10^-4, in which both medians are exact.
WITH priced AS (
    SELECT label, paid_by, date, price, CAST(price * 10000 AS BIGINT) AS amount,
           CAST(median(amount) OVER (PARTITION BY label) AS BIGINT) AS centre
    FROM ${labelled_entries}
    WHERE price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY label) >= 5
)
SELECT label, paid_by, date, price,
       CAST(centre * 0.0001 AS DECIMAL(14, 4)) AS median_price, CAST(spread * 0.0001 AS DECIMAL(14, 4)) AS mad
FROM (SELECT *, CAST(median(abs(amount - centre)) OVER (PARTITION BY label) AS BIGINT) AS spread FROM priced)
WHERE spread > 0 AND abs(amount - centre) > 5 * spread
