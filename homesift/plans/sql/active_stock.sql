-- Every advert listed in every month of its life, then counted.
WITH adverts AS (
    SELECT offer_type, min(month_start) AS first_month, max(month_start) AS last_month,
        max(created_at)::DATE - min(created_at)::DATE AS lasted
    FROM scrapes
    WHERE is_home AND is_offered AND NOT no_id AND created_at IS NOT NULL
    GROUP BY id, offer_type
)
SELECT offer_type, stock_month, count(*) AS n_active,
    count(*) FILTER (stock_month = first_month) AS n_new,
    count(*) FILTER (stock_month = last_month) AS n_gone,
    median(lasted::DOUBLE) FILTER (stock_month = last_month) AS median_days
FROM (SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS stock_month FROM adverts)
GROUP BY ALL
