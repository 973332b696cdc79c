SELECT item, coalesce(category, 'other') AS category, rule_id, keyword
FROM (SELECT DISTINCT unnest(basket) AS item FROM ${baskets})
LEFT JOIN category_rules
  ON CASE WHEN keyword <> '' AND contains(item, lower(keyword)) THEN
     regexp_matches(item, '(^|[^\pL\p{Nd}_])' || regexp_escape(lower(keyword)) || '($|[^\pL\p{Nd}_])') END
QUALIFY row_number() OVER (PARTITION BY item ORDER BY rule_id) = 1
