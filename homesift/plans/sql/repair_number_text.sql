-- The texts that are present but no number, read in local style.
WITH unreadable AS (
    FROM (
        SELECT id,
            unnest(['data_pricetotal', 'data_livingarea', 'data_gpscoord_lat', 'data_gpscoord_lon']) AS column_name,
            unnest([data_pricetotal, data_livingarea, data_gpscoord_lat, data_gpscoord_lon]) AS raw_text,
            unnest([pricetotal_text, livingarea_text, lat_text, lon_text]) AS number_text
        FROM homes
    )
    WHERE raw_text NOT IN ('', '.') AND number_text = ''
)
SELECT id, column_name, raw_text,
    TRY_CAST(regexp_extract(
        raw_text.replace(' ', '').replace(chr(160), '').regexp_replace('(Kč|,-|m²|m2)$', '').replace(',', '.'),
        '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
    ) AS DOUBLE) AS repaired
FROM unreadable
