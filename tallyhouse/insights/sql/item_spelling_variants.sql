WITH words AS (
    SELECT item, frequency FROM ${extract_items} WHERE length(item) >= 4 AND NOT regexp_matches(item, '[0-9]')
),
-- What is left of two texts from the first place at which they differ.
rests AS (
    SELECT *, variant[place:] AS v, canonical[place:] AS c
    FROM (
        SELECT a.item AS variant, b.item AS canonical, a.frequency AS variant_frequency,
               b.frequency AS canonical_frequency,
               list_position([a.item[i] = b.item[i] FOR i IN range(1, length(a.item) + 2)], false) AS place
        FROM words a JOIN words b ON b.frequency >= 5 * a.frequency AND abs(length(a.item) - length(b.item)) <= 1
    )
)
SELECT variant, canonical, variant_frequency, canonical_frequency
FROM rests
WHERE v[2:] = c[2:] OR v[2:] = c OR v = c[2:] OR v[2] || v[1] || v[3:] = c
QUALIFY row_number() OVER (PARTITION BY variant ORDER BY canonical_frequency DESC, canonical) = 1
