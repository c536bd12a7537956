-- The runs of each advert's sightings without a gap of over 30 days.
WITH sightings AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY id ORDER BY created_at) AS gap
    FROM (SELECT DISTINCT id, created_at FROM scrapes WHERE NOT no_id AND created_at IS NOT NULL)
)
SELECT id, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS n_sightings
FROM (
    SELECT *, count(*) FILTER (gap > 720 * 3600000000) OVER (PARTITION BY id ORDER BY created_at) AS spell
    FROM sightings
)
GROUP BY id, spell
