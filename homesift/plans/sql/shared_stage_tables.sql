-- The columns, rows and distinct ids of each published stage and of the summary.
WITH names AS (
    SELECT
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE listings_raw)) AS whole,
        'id,data_offertype,data_type,data_pricetotal,data_livingarea,data_city,data_district' AS core
)
SELECT 'unique_listings' AS table_name, (SELECT whole FROM names) AS column_names,
    count(*) AS total_rows, count(DISTINCT id) AS unique_ids
FROM homes
UNION ALL SELECT 'geo_area', (SELECT whole FROM names), count(*), count(DISTINCT id) FROM homes WHERE is_located AND is_sized
UNION ALL SELECT 'reduced', (SELECT core FROM names), count(*), count(DISTINCT id) FROM homes WHERE is_located AND is_sized
UNION ALL SELECT 'logical', (SELECT core FROM names), count(*), count(DISTINCT id) FROM logical
UNION ALL SELECT 'priced', (SELECT core || ',price_per_m2' FROM names), count(*), count(DISTINCT id) FROM cleaned
UNION ALL SELECT 'offer_summary', 'offer_type,avg_price_per_m2,count_rows', count(DISTINCT offer_type), NULL FROM cleaned
