-- Distinct items per portal, day and outcome.
SELECT portal, fetched_at::DATE AS fetch_day,
    count(*) FILTER (outcome = 'loaded') AS n_loaded,
    count(*) FILTER (outcome = 'no_id') AS n_no_id,
    count(*) FILTER (outcome = 'malformed') AS n_malformed
FROM items
GROUP BY ALL
