-- What each combination of area limits and band widening would keep.
SELECT bands.offer_type, min_area, max_area, widening, count(ppm) AS n_kept, avg(ratio) AS mean_ppm
FROM (
    FROM (VALUES ('rent', 50, 1500), ('sale', 5000, 300000)) AS offers (offer_type, low, high),
        unnest([10, 16, 25]) AS lows (min_area),
        unnest([250, 500, 1000]) AS highs (max_area),
        unnest([1, 2, 4]) AS factors (widening)
) AS bands
LEFT JOIN homes
    ON homes.offer_type = bands.offer_type
    AND area BETWEEN min_area AND max_area
    AND ratio BETWEEN low / widening AND high * widening
GROUP BY ALL
