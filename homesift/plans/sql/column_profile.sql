-- Each column of the adverts and of the register with its type and how many rows fill it.
WITH filled AS (
    SELECT 'listings_raw' AS table_name, *, (SELECT count(*) FROM listings_raw) AS total_rows
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM listings_raw) ON * INTO NAME column_name VALUE non_null)
    UNION ALL
    SELECT 'territory', *, (SELECT count(*) FROM territory)
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM territory) ON * INTO NAME column_name VALUE non_null)
)
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
    replace(lower(data_type), 'varchar', 'string') AS column_type, non_null, total_rows
FROM filled
JOIN information_schema.columns USING (table_name, column_name)
