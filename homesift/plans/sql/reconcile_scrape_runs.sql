-- Each run's claimed item count against the items that arrived.
SELECT run_id, portal, item_count AS claimed,
    count(DISTINCT item_id) AS received, count(item_id) - received AS redelivered,
    CASE
        WHEN portal IS NULL THEN 'unlogged'
        WHEN claimed IS NULL THEN 'open'
        ELSE ['short', 'complete', 'surplus'][2 + sign(received - claimed)]
    END AS verdict
FROM scrape_runs
FULL JOIN scrape_items USING (run_id)
GROUP BY run_id, portal, item_count
