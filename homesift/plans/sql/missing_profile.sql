-- How many unique homes miss each essential field.
SELECT *, ((20000 * nulls + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5, 2) AS null_pct
FROM (
    SELECT
        unnest(['data_pricetotal', 'data_livingarea', 'data_district', 'data_gpscoord_lat', 'data_gpscoord_lon'])
            AS column_name,
        unnest([sum(no_price), sum(no_area), sum(no_district), sum(no_lat), sum(no_lon)])::BIGINT AS nulls,
        count(*) AS total
    FROM homes
)
