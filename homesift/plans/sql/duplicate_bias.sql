-- Yearly count and mean price of plausible scrapes, with and without deduplication.
SELECT rok, offer_type, count(*) AS n_scrapes, count(*) FILTER (survives) AS n_listings,
    avg(ratio) AS mean_all, avg(ratio) FILTER (survives) AS mean_unique, mean_all / mean_unique AS bias_ratio
FROM (SELECT *, age IN (SELECT age FROM homes) AS survives FROM scrapes WHERE is_plausible)
GROUP BY rok, offer_type
