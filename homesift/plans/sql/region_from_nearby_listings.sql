-- The region that most homes name in the grid cell of each home that has none.
WITH gridded AS (SELECT id, kraj, floor(lat * 8) AS y, floor(lon * 8) AS x FROM homes WHERE has_point),
tallies AS (SELECT y, x, kraj AS choice, count(*) AS votes FROM gridded WHERE kraj IS NOT NULL GROUP BY ALL)
SELECT id, first(choice ORDER BY votes DESC, choice) AS inferred_kraj,
    coalesce(max(votes), 0) AS n_votes, coalesce(sum(votes), 0)::BIGINT AS n_voters
FROM gridded
LEFT JOIN tallies USING (y, x)
WHERE kraj IS NULL
GROUP BY id
