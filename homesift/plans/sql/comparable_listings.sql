-- The five nearest comparables of each home, found by measuring to all of them.
WITH taken AS (FROM cleaned WHERE id IS NOT NULL AND rok IS NOT NULL AND has_point),
near AS (
    SELECT a.id, b.id AS other, b.ratio AS other_ppm,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        )))::BIGINT AS metres
    FROM taken AS a
    JOIN taken AS b USING (rok, offer_type, property_type)
    WHERE a.id <> b.id AND metres <= 10000
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY metres, b.id) <= 5
)
SELECT id, count(other)::INTEGER AS n_comparables, first(other ORDER BY metres, other) AS nearest_id,
    max(metres) AS farthest_m, median(other_ppm) * area::DOUBLE AS estimated_price
FROM taken
LEFT JOIN near USING (id)
GROUP BY id, area
