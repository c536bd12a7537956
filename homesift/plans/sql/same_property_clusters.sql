-- The connected components of all linked pairs of adverts.
WITH RECURSIVE taken AS (FROM cleaned WHERE id IS NOT NULL AND created_at IS NOT NULL AND has_point),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM taken AS a
    JOIN taken AS b USING (offer_type, property_type, area)
    WHERE abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 720 * 3600000000
        AND 100 * greatest(a.price, b.price) <= 105 * least(a.price, b.price)
        AND round(2 * 6371000 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        ))) <= 50
),
reached (id, member) AS (
    SELECT id, id FROM taken
    UNION
    SELECT id, other FROM reached JOIN links ON member = one
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT id, min(member) AS cluster_id FROM reached GROUP BY id)
