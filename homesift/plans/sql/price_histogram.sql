-- The cleaned homes in equal buckets across each band.
WITH buckets AS (
    SELECT offer_type, property_type, unnest(range(low, high, width))::INTEGER AS bucket_from, width, high
    FROM (SELECT DISTINCT offer_type, property_type FROM cleaned)
    JOIN (VALUES ('rent', 50, 1500, 50), ('sale', 5000, 300000, 5000)) AS bands (offer_type, low, high, width)
        USING (offer_type)
)
SELECT offer_type, property_type, bucket_from,
    count(*) FILTER (ppm >= bucket_from AND (ppm < bucket_from + width OR bucket_from + width = high)) AS n_listings,
    avg((ppm < bucket_from + width OR bucket_from + width = high)::DOUBLE) AS cumulative_share
FROM buckets
JOIN cleaned USING (offer_type, property_type)
GROUP BY ALL
