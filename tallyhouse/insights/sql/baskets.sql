-- Each distinct text with its items, in order and with repeats.
SELECT items, list_filter(
    [regexp_replace(piece, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')
     FOR piece IN regexp_split_to_array(lower(items), ',|&|\+|/|\n| and | with ')],
    lambda item: length(item) >= 3 AND item NOT IN ('and', 'for', 'etc', 'the', 'with', 'without')
) AS basket
FROM (SELECT DISTINCT items FROM bronze_entries)
