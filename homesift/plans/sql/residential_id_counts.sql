-- Residential scrapes and their distinct ids.
SELECT count(*) AS total_rows, count(DISTINCT id) AS unique_ids FROM scrapes WHERE is_home
