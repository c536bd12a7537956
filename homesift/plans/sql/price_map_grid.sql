-- Prices per grid cell at three zoom levels.
SELECT cells_per_degree,
    floor(lat * cells_per_degree)::INTEGER AS cell_y, floor(lon * cells_per_degree)::INTEGER AS cell_x,
    offer_type, count(*) AS n_listings, avg(ratio) AS mean_ppm, median(ratio) AS median_ppm
FROM cleaned, unnest([4, 16, 64]) AS grids (cells_per_degree)
WHERE has_point
GROUP BY ALL
