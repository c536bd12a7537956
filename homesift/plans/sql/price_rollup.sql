-- Prices for country, regions and districts, per year and over all years.
SELECT ['okres', 'kraj', 'country'][1 + grouping(kraj) + grouping(okres)] AS geo_level, grouping(rok) = 1 AS all_years,
    kraj, okres, rok, offer_type, count(*) AS n_listings, avg(ratio) AS mean_ppm, median(ratio) AS median_ppm
FROM cleaned
GROUP BY offer_type, ROLLUP (kraj, okres), ROLLUP (rok)
