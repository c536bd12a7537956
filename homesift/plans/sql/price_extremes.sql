-- The range and mean of the price per m² before the bands apply.
SELECT min(ppm) AS min_price_per_m2, max(ppm) AS max_price_per_m2, avg(ratio) AS avg_price_per_m2 FROM logical
