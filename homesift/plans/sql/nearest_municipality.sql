-- The nearest centre of each home with a point, found by measuring to every centre.
WITH closest AS (
    SELECT age,
        min({
            metres: round(2 * 6371000 * asin(sqrt(
                sin(radians(b.lat - a.lat) / 2) ^ 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
            )))::BIGINT,
            code: obec_kod
        }) AS best
    FROM homes AS a, territory AS b
    WHERE has_point AND b.lat IS NOT NULL AND b.lon IS NOT NULL
    GROUP BY age
)
SELECT id, obec_kod, best.metres AS distance_m, (obec_key = city_key) IS TRUE AS city_agrees
FROM homes
LEFT JOIN closest USING (age)
LEFT JOIN register ON obec_kod = best.code
WHERE has_point
