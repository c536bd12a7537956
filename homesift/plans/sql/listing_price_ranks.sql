-- Each cleaned home's standing nationally and within its district.
SELECT id, ppm, cume_dist() OVER (PARTITION BY offer_type ORDER BY ppm) AS national_share,
    if(okres IS NULL OR rok IS NULL, NULL, rank() OVER (peers ORDER BY ppm DESC)) AS district_rank,
    if(okres IS NULL OR rok IS NULL, NULL, count(*) OVER peers) AS district_size
FROM cleaned
WINDOW peers AS (PARTITION BY okres, rok, offer_type, property_type)
