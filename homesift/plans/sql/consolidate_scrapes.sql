-- Each field of a home from the latest scrape that has it.
SELECT id, count(*) AS n_rows,
    arg_min(data_pricetotal, age) FILTER (NOT no_price) AS data_pricetotal,
    arg_min(data_livingarea, age) FILTER (NOT no_area) AS data_livingarea,
    arg_min(data_city, age) FILTER (NOT no_city) AS data_city,
    arg_min(data_district, age) FILTER (NOT no_district) AS data_district,
    arg_min(data_gpscoord_lat, age) FILTER (has_point) AS data_gpscoord_lat,
    arg_min(data_gpscoord_lon, age) FILTER (has_point) AS data_gpscoord_lon,
    (
        list_sum(arg_min([no_price, no_area, no_city, no_district, NOT has_point], age))
        - list_sum([min(no_price), min(no_area), min(no_city), min(no_district), min(NOT has_point)])
    )::INTEGER AS n_filled
FROM scrapes
WHERE is_home AND NOT no_id
GROUP BY id
