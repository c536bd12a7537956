-- Each region's prices, trimmed at three standard deviations until nothing more is dropped.
WITH RECURSIVE trimmed (kraj, offer_type, n_start, n_rounds, prices) AS (
    SELECT kraj, offer_type, count(*), 0, list(ppm) FROM logical WHERE is_offered AND ppm IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT kraj, offer_type, n_start, n_rounds + 1, kept
    FROM (
        SELECT *, [p FOR p IN prices IF abs(ln(p) - centre) <= 3 * spread + 1e-12] AS kept
        FROM (
            SELECT *, list_avg([ln(p) FOR p IN prices]) AS centre, list_stddev_pop([ln(p) FOR p IN prices]) AS spread
            FROM trimmed
        )
    )
    WHERE len(kept) < len(prices)
)
SELECT DISTINCT ON (kraj, offer_type) kraj, offer_type, n_start, len(prices) AS n_kept, n_rounds,
    list_min(prices) AS low_ppm, list_max(prices) AS high_ppm, list_avg(prices) AS mean_ppm
FROM trimmed
ORDER BY n_rounds DESC
