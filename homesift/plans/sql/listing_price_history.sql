-- The unbroken runs of one price of each advert.
WITH observations AS (
    SELECT id, created_at, min(price) AS price
    FROM scrapes
    WHERE NOT no_id AND created_at IS NOT NULL AND is_priced
    GROUP BY ALL
),
runs AS (
    SELECT id, price, min(created_at) AS valid_from, count(*) AS n_observations
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY id ORDER BY created_at)
                - row_number() OVER (PARTITION BY id, price ORDER BY created_at) AS run
        FROM observations
    )
    GROUP BY id, price, run
)
SELECT id, (row_number() OVER by_time)::INTEGER AS version_no, price, valid_from,
    lead(valid_from) OVER by_time AS valid_to, n_observations, price - lag(price) OVER by_time AS price_change
FROM runs
WINDOW by_time AS (PARTITION BY id ORDER BY valid_from)
