-- The homes with an unreadable price or area that pass every rule after repair.
WITH bare AS (
    SELECT *,
        regexp_extract(
            replace(regexp_replace(regexp_replace(COLUMNS('^data_(pricetotal|livingarea)$'),
                '[ \x{A0}]', '', 'g'), '(Kč|,-|m²|m2)$', ''), ',', '.'),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS 'local_\1',
        [
            TRY_CAST(replace(m, ',', '.') AS DECIMAL(38, 0))
            FOR m IN regexp_extract_all(
                data_description, '(?:^|[^0-9])[1-9]\+(?:kk|1)\W{1,3}([0-9]+(?:[.,][0-9]+)?)[ \x{A0}]?m[²2]', 1
            )
        ] AS mentions
    FROM homes
    WHERE (price IS NULL OR area IS NULL) AND is_located AND NOT has_numeric_district
),
repaired AS (
    SELECT id, offer_type, property_type,
        coalesce(price, TRY_CAST(local_pricetotal AS DECIMAL(38, 0))) AS new_price,
        TRY_CAST(local_livingarea AS DECIMAL(38, 0)) AS local_area,
        coalesce(area, local_area, [m FOR m IN mentions IF m BETWEEN 16 AND 500][1]) AS new_area,
        TRY(((2000000 * new_price::HUGEINT + new_area::HUGEINT) // (2 * new_area::HUGEINT))::DECIMAL(38, 0))
            * 0.000001 AS new_ppm,
        if(price IS NULL, 'local_style', 'stated') AS price_source,
        if(area IS NULL, if(local_area IS NULL, 'description', 'local_style'), 'stated') AS area_source
    FROM bare
)
SELECT id, offer_type, property_type, new_price AS price, new_area AS area, new_ppm AS ppm, price_source, area_source
FROM repaired
WHERE new_area BETWEEN 16 AND 500
    AND CASE offer_type
        WHEN 'rent' THEN new_ppm BETWEEN 50 AND 1500
        WHEN 'sale' THEN new_ppm BETWEEN 5000 AND 300000
    END
