-- Each unmatched district key with its closest official key.
WITH unmatched AS (
    SELECT district_key, count(*) AS n_listings FROM homes WHERE NOT no_district AND okres IS NULL GROUP BY ALL
),
-- DuckDB counts edits in bytes, so the letters of each pair are first renamed to one byte each.
compared AS (
    SELECT district_key, okres_key,
        levenshtein(
            array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(district_key, '.')], ''),
            array_to_string([chr(list_position(letters, c)) FOR c IN regexp_extract_all(okres_key, '.')], '')
        ) AS edits
    FROM (
        SELECT *, list_distinct(regexp_extract_all(district_key || okres_key, '.')) AS letters
        FROM unmatched, (SELECT DISTINCT okres_key FROM register)
    )
)
SELECT district_key, n_listings,
    first(okres_key ORDER BY edits, okres_key) AS suggestion, min(edits)::INTEGER AS n_edits
FROM unmatched
LEFT JOIN (FROM compared WHERE 3 * edits <= length(okres_key)) USING (district_key)
GROUP BY ALL
