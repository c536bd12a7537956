-- Homes without a stated price against the others, by region, offer and type.
SELECT kraj, offer_type, property_type, count(*) AS n_listings, count(*) FILTER (no_price) AS n_on_request,
    avg(no_price::DOUBLE) AS on_request_share,
    median(area::DOUBLE) FILTER (is_sized AND no_price) AS median_area_on_request,
    median(area::DOUBLE) FILTER (is_sized AND NOT no_price) AS median_area_other
FROM homes
GROUP BY ALL
