SELECT item, count(*) AS frequency, count(*) FILTER (is_first) AS entry_count,
       CAST(sum(price) FILTER (is_first) AS DECIMAL(20, 2)) AS total_spent
FROM (SELECT *, list_position(basket, item) = place AS is_first FROM ${item_occurrences})
GROUP BY ALL
