-- Timely plausible upserts in each of the four periods that they fall in.
SELECT date_trunc('week', changed_at)::DATE - days_back AS period_start, kraj, offer_type,
    count(*) AS n_updates, avg(ratio) AS mean_ppm
FROM updates, unnest([0, 7, 14, 21]) AS starts (days_back)
WHERE change_type = 'upsert' AND is_plausible AND received_at <= changed_at + INTERVAL 7 DAY
GROUP BY ALL
