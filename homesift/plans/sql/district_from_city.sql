-- The districts that have a municipality named like each unmatched home's city.
SELECT id, count(DISTINCT okres_kod)::INTEGER AS n_candidates, if(n_candidates = 1, min(okres_kod), NULL) AS okres_kod
FROM homes
LEFT JOIN register ON obec_key = if(no_city, NULL, city_key)
WHERE okres IS NULL
GROUP BY id
