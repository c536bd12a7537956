-- The terms that the jobs' SQL definitions share, in DuckDB's dialect and with the default rules.

-- The register, with the keys of its district and municipality names.
register AS (
    SELECT *,
        trim(okres_text, ' ').regexp_replace('[[:space:]]+', ' ', 'g')
            .regexp_replace(' ?- ?', '-', 'g').lower() AS okres_key,
        trim(obec_text, ' ').regexp_replace('[[:space:]]+', ' ', 'g')
            .regexp_replace(' ?- ?', '-', 'g').lower() AS obec_key
    FROM territory
),

-- Scrapes and distinct updates side by side, with the parts of their texts that are well-formed.
matched AS (
    SELECT *,
        regexp_extract(
            COLUMNS('^data_(?:gpscoord_)?(pricetotal|livingarea|lat|lon)$'),
            '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS '\1_text',
        CASE WHEN regexp_full_match(
            createdat, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
        ) AND createdat >= '0001' THEN regexp_extract(createdat, '^.{10}(.{9}(\.\d{1,6})?)?') END AS time_text,
        CASE lower(data_district)
            WHEN 'hlavní město praha' THEN 'Praha'
            WHEN 'ostrava' THEN 'Ostrava-město'
            ELSE data_district
        END AS aliased_district
    FROM (
        SELECT *, false AS is_update FROM listings_raw
        UNION ALL BY NAME
        SELECT DISTINCT *, true AS is_update FROM listing_updates
    )
),

parsed AS (
    SELECT *,
        data_offertype AS offer_type,
        data_type AS property_type,
        TRY_CAST(pricetotal_text AS DECIMAL(38, 0)) AS price,
        TRY_CAST(livingarea_text AS DECIMAL(38, 0)) AS area,
        -- Whole millionths, because DuckDB would divide decimals as doubles.
        TRY(
            sign(price) * sign(area)
            * ((2000000 * abs(price)::HUGEINT + abs(area)::HUGEINT) // nullif(2 * abs(area)::HUGEINT, 0))
        ) AS millionths,
        TRY_CAST(millionths AS DECIMAL(38, 0)) * 0.000001 AS ppm,
        ppm::DOUBLE AS ratio,
        TRY_CAST(time_text AS TIMESTAMP) AS created_at,
        year(created_at)::INTEGER AS rok,
        date_trunc('month', created_at)::DATE AS month_start,
        (
            TRY_CAST(lat_text AS DOUBLE) BETWEEN 48.5 AND 51.1 AND TRY_CAST(lon_text AS DOUBLE) BETWEEN 12.0 AND 18.9
        ) IS TRUE AS has_point,
        if(has_point, TRY_CAST(lat_text AS DOUBLE), NULL) AS lat,
        if(has_point, TRY_CAST(lon_text AS DOUBLE), NULL) AS lon,
        trim(aliased_district, ' ').regexp_replace('[[:space:]]+', ' ', 'g')
            .regexp_replace(' ?- ?', '-', 'g').lower() AS okres_norm,
        trim(okres_norm, ' ') AS district_key,
        trim(data_city, ' ').regexp_replace('[[:space:]]+', ' ', 'g')
            .regexp_replace(' ?- ?', '-', 'g').lower() AS city_key,
        if(contains(url, '://'), lower(split_part(url[strpos(url, '://') + 3:], '/', 1)), NULL) AS portal,
        coalesce(id, '') IN ('', '.') AS no_id,
        coalesce(data_pricetotal, '') IN ('', '.') AS no_price,
        coalesce(data_livingarea, '') IN ('', '.') AS no_area,
        coalesce(data_city, '') IN ('', '.') AS no_city,
        coalesce(data_district, '') IN ('', '.') AS no_district,
        coalesce(data_gpscoord_lat, '') IN ('', '.') AS no_lat,
        coalesce(data_gpscoord_lon, '') IN ('', '.') AS no_lon
    FROM matched
),

-- The same with their region and the outcome of every test. A smaller `age` is a later scrape.
judged AS (
    SELECT parsed.*, official.okres, official.kraj,
        (data_type IN ('apartment', 'house')) IS TRUE AS is_home,
        (offer_type IN ('rent', 'sale')) IS TRUE AS is_offered,
        NOT (no_district AND (no_lat OR no_lon)) AS is_located,
        (area BETWEEN 16 AND 500) IS TRUE AS is_sized,
        (price > 0) IS TRUE AS is_priced,
        regexp_full_match(data_district, '[0-9]+') IS TRUE AS has_numeric_district,
        CASE offer_type
            WHEN 'rent' THEN ppm BETWEEN 50 AND 1500
            WHEN 'sale' THEN ppm BETWEEN 5000 AND 300000
        END IS TRUE AS in_band,
        is_located AND is_sized AND is_priced AND NOT has_numeric_district AS is_logical,
        is_home AND is_sized AND in_band AS is_plausible,
        is_home AND is_offered AND is_sized AND price IS NOT NULL AND has_point AS is_reported,
        row_number() OVER (
            ORDER BY createdat DESC NULLS LAST, data_offertype, data_type, data_pricetotal, data_livingarea,
                data_city, data_district, data_gpscoord_lat, data_gpscoord_lon, url, data_images, data_description
        ) AS age
    FROM parsed
    LEFT JOIN (
        SELECT okres_key, min(okres_text) AS okres, min(upper(kraj_text)) AS kraj FROM register GROUP BY ALL
    ) AS official ON district_key = okres_key
),

scrapes AS (FROM judged WHERE NOT is_update),
updates AS (FROM judged WHERE is_update),

-- The latest scrape of each id; the latest residential one; and those of the latter that pass the rules.
latest AS (FROM scrapes WHERE age IN (SELECT min(age) FROM scrapes GROUP BY id)),
homes AS (FROM scrapes WHERE age IN (SELECT min(age) FROM scrapes WHERE is_home GROUP BY id)),
logical AS (FROM homes WHERE is_logical),
cleaned AS (FROM logical WHERE in_band),

-- The category of each unique home in the four quality checks.
verdicts AS (
    SELECT
        if(no_area, 'missing',
            if(area <= 16, 'suspiciously_small', if(area > 500, 'suspiciously_large', 'ok'))) AS area,
        if(no_price, 'missing', if(price <= 0, 'invalid_zero_or_neg', 'ok')) AS price,
        if(no_district, 'missing', 'ok') AS district,
        if(has_point, 'valid_cz_range',
            if(data_gpscoord_lat || data_gpscoord_lon IS NULL, 'missing', 'out_of_range')) AS gps
    FROM homes
),

-- The update that decides about each id of the change feed.
deciding AS (
    SELECT DISTINCT ON (id) *
    FROM updates
    WHERE id IS NOT NULL AND change_type IN ('upsert', 'delete')
    ORDER BY changed_at DESC, update_id DESC
),

-- Each scraper item once, with its record if it is well-formed.
items AS (
    SELECT *,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS record,
        CASE
            WHEN record IS NULL THEN 'malformed'
            WHEN coalesce(record ->> '$.id', '') IN ('', '.') THEN 'no_id'
            ELSE 'loaded'
        END AS outcome
    FROM (SELECT DISTINCT * FROM scrape_items)
    LEFT JOIN scrape_runs USING (run_id)
),

-- The least district outline that holds each point of a home, found by testing every edge.
enclosing AS (
    SELECT lat, lon, min(okres_kod) AS located_kod
    FROM (
        SELECT lat, lon, okres_kod
        FROM (SELECT DISTINCT lat, lon FROM homes WHERE has_point)
        JOIN (
            SELECT okres_kod, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM district_borders
        ) ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
        GROUP BY ALL
        HAVING count(*) FILTER (
            (a.lat > lat) <> (b.lat > lat) AND lon < a.lon + (lat - a.lat) / nullif(b.lat - a.lat, 0) * (b.lon - a.lon)
        ) % 2 = 1
        OR bool_or(
            lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
            AND (b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
        )
    )
    GROUP BY ALL
),

-- The last published figure of each region, year and indicator, and the mean prices they are set against.
figures AS (
    SELECT upper(kraj_text) AS kraj, rok, ukazatel, last(hodnota ORDER BY published_on, hodnota) AS figure
    FROM region_indicators
    WHERE hodnota IS NOT NULL
    GROUP BY ALL
),
regional_means AS (
    SELECT kraj, rok, offer_type, count(*) AS n_listings, avg(ppm) AS mean_ppm
    FROM cleaned
    WHERE kraj IS NOT NULL AND rok IS NOT NULL
    GROUP BY ALL
)
