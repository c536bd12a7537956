-- The connected components of dense grid cells.
WITH RECURSIVE gridded AS (
    SELECT {y: floor(lat * 32)::INTEGER, x: floor(lon * 32)::INTEGER} AS cell, offer_type, ratio
    FROM cleaned
    WHERE has_point
),
dense AS (SELECT cell FROM gridded GROUP BY cell QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()),
reached (cell, member) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT reached.cell, dense.cell
    FROM reached
    JOIN dense ON abs(member.y - dense.cell.y) <= 1 AND abs(member.x - dense.cell.x) <= 1
)
SELECT corner.y AS cell_y, corner.x AS cell_x, count(DISTINCT cell) AS n_cells, count(*) AS n_listings,
    median(ratio) FILTER (offer_type = 'sale') AS median_sale_ppm
FROM gridded
JOIN (SELECT cell, min(member) AS corner FROM reached GROUP BY cell) USING (cell)
GROUP BY ALL
