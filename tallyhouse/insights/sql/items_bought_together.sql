WITH contents AS (
    SELECT id, unnest(list_distinct(basket)) AS item
    FROM (SELECT row_number() OVER (ORDER BY items) AS id, basket FROM bronze_entries JOIN ${baskets} USING (items))
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS holders, (SELECT count(DISTINCT id) FROM contents) AS total
    FROM contents
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_count, count(*) / a.holders AS confidence,
       count(*) * a.total / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.item < b.item
GROUP BY a.item, b.item, a.holders, b.holders, a.total
HAVING count(*) >= 2 AND count(*) * 2000 >= a.total
