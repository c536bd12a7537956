-- Missing values per column, and the categories of the four quality checks.
WITH gaps AS (
    SELECT count(*) FILTER (no_price) AS data_pricetotal, count(*) FILTER (no_area) AS data_livingarea,
        count(*) FILTER (no_district) AS data_district,
        count(*) FILTER (no_lat) AS data_gpscoord_lat, count(*) FILTER (no_lon) AS data_gpscoord_lon
    FROM homes
),
findings AS (
    SELECT 'missing' AS check_name, category, n FROM (UNPIVOT gaps ON * INTO NAME category VALUE n)
    UNION ALL
    SELECT check_name, category, count(*) FROM (UNPIVOT verdicts ON * INTO NAME check_name VALUE category) GROUP BY ALL
)
SELECT *, ((20000 * n + total) // nullif(2 * total, 0) * 0.01)::DECIMAL(5, 2) AS pct
FROM (SELECT *, (SELECT count(*) FROM homes) AS total FROM findings)
