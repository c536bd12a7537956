-- Rows, distinct ids and losses of each stage.
SELECT *, lag(total_rows, 1, total_rows) OVER (ORDER BY stage_no) - total_rows AS rows_lost
FROM (
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS total_rows, count(DISTINCT id) AS unique_ids FROM scrapes
    UNION ALL SELECT 2, 'residential', count(*), count(DISTINCT id) FROM scrapes WHERE is_home
    UNION ALL SELECT 3, 'unique', count(*), count(DISTINCT id) FROM homes
    UNION ALL SELECT 4, 'geo_area', count(*), count(DISTINCT id) FROM homes WHERE is_located AND is_sized
    UNION ALL SELECT 5, 'reduced', count(*), count(DISTINCT id) FROM homes WHERE is_located AND is_sized
    UNION ALL SELECT 6, 'logical', count(*), count(DISTINCT id) FROM logical
    UNION ALL SELECT 7, 'priced', count(*), count(DISTINCT id) FROM cleaned
)
