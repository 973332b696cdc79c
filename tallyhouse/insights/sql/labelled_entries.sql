-- The expenses that say what they were for, with that wording lower-cased and trimmed.
SELECT *, lower(trim(items, ' ')) AS label FROM ${silver_entries} WHERE trim(items, ' ') <> ''
