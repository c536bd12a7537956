-- The areas mentioned in the descriptions of the homes that state none.
SELECT id, len(mentions)::INTEGER AS n_mentions,
    [m FOR m IN mentions IF m BETWEEN 16 AND 500][1]::INTEGER AS recovered_area
FROM (
    SELECT id,
        [
            TRY_CAST(replace(m, ',', '.') AS DECIMAL(38, 0))
            FOR m IN regexp_extract_all(coalesce(data_description, ''), '([0-9]+([.,][0-9]+)?)[ \x{A0}]?m[²2]', 1)
        ] AS mentions
    FROM homes
    WHERE area IS NULL
)
