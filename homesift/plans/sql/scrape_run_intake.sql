-- The cleaned homes among the bulk load and the items of complete runs, with the item each came from.
WITH admitted AS (
    SELECT run_id FROM items WHERE run_status = 'succeeded' GROUP BY run_id, item_count HAVING count(*) = item_count
), both_sources AS (
    FROM listings_raw
    UNION ALL BY NAME
    SELECT run_id, item_id,
        record ->> '$.id' AS id,
        record ->> '$.createdAt' AS createdat,
        record ->> '$.data.offerType' AS data_offertype,
        record ->> '$.data.type' AS data_type,
        record ->> '$.data.priceTotal' AS data_pricetotal,
        record ->> '$.data.livingArea' AS data_livingarea,
        record ->> '$.data.city' AS data_city,
        record ->> '$.data.district' AS data_district,
        record ->> '$.data.gpsCoord.lat' AS data_gpscoord_lat,
        record ->> '$.data.gpsCoord.lon' AS data_gpscoord_lon,
        record ->> '$.url' AS url,
        record ->> '$.data.description' AS data_description
    FROM items SEMI JOIN admitted USING (run_id)
    WHERE outcome = 'loaded'
), survivors AS (
    SELECT DISTINCT ON (id) *,
        TRY_CAST(regexp_extract(
            COLUMNS('^data_(pricetotal|livingarea)$'),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS DECIMAL(38, 0))::HUGEINT AS '\1'
    FROM both_sources
    WHERE data_type IN ('apartment', 'house')
    ORDER BY createdat DESC NULLS LAST, data_offertype, data_type, data_pricetotal, data_livingarea, data_city,
        data_district, data_gpscoord_lat, data_gpscoord_lon, url, data_images, data_description, item_id NULLS FIRST
)
SELECT id, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district,
    TRY(((2000000 * pricetotal + livingarea) // (2 * livingarea))::DECIMAL(38, 0)) * 0.000001 AS price_per_m2,
    run_id, item_id
FROM survivors
WHERE livingarea BETWEEN 16 AND 500
    AND CASE data_offertype
        WHEN 'rent' THEN price_per_m2 BETWEEN 50 AND 1500
        WHEN 'sale' THEN price_per_m2 BETWEEN 5000 AND 300000
    END
    AND regexp_full_match(data_district, '[0-9]+') IS NOT TRUE
    AND (data_district NOT IN ('', '.') OR (data_gpscoord_lat NOT IN ('', '.') AND data_gpscoord_lon NOT IN ('', '.')))
