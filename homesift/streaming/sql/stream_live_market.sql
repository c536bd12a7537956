-- The adverts whose deciding update is a plausible upsert, per region and offer type.
SELECT kraj, offer_type, count(*) AS n_live, avg(ratio) AS mean_ppm
FROM deciding
WHERE change_type = 'upsert' AND is_plausible
GROUP BY ALL
