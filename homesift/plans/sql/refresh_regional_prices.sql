-- Regional prices from the bulk load and the feed's upserts at once.
SELECT rok, kraj, offer_type, property_type, count(*) AS n_listings, avg(ratio) AS mean_ppm, median(ratio) AS median_ppm
FROM judged
WHERE is_reported AND age IN (SELECT min(age) FROM judged WHERE NOT is_update OR change_type = 'upsert' GROUP BY id)
GROUP BY ALL
