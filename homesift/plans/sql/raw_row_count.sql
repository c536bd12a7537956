-- The number of raw scrapes.
SELECT count(*) AS total_rows FROM scrapes
