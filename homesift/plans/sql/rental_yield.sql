-- Median rents against median sale prices per district, year and type.
SELECT okres, rok, property_type,
    count(*) FILTER (offer_type = 'rent') AS n_rent, count(*) FILTER (offer_type = 'sale') AS n_sale,
    median(ratio) FILTER (offer_type = 'rent') AS rent_ppm, median(ratio) FILTER (offer_type = 'sale') AS sale_ppm,
    1200 * rent_ppm / sale_ppm AS gross_yield_pct
FROM cleaned
WHERE okres IS NOT NULL AND rok IS NOT NULL
GROUP BY okres, rok, property_type
