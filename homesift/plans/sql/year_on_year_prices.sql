-- Each region's yearly median against the year before and against its first year.
SELECT *,
    if(lag(rok) OVER series = rok - 1, median_ppm / lag(median_ppm) OVER series, NULL) AS growth_factor,
    100 * median_ppm / first(median_ppm) OVER series AS price_index
FROM (
    SELECT kraj, offer_type, property_type, rok, count(*) AS n_listings, median(ratio) AS median_ppm
    FROM cleaned
    WHERE rok IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY kraj, offer_type, property_type ORDER BY rok)
