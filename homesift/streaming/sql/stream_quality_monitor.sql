-- Late arrivals and missing values per day of change.
SELECT changed_at::DATE AS change_day, count(*) AS n_updates,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
    count(*) FILTER (is_upsert) AS n_upserts,
    count(*) FILTER (is_upsert AND no_price) AS missing_price,
    count(*) FILTER (is_upsert AND no_area) AS missing_area,
    count(*) FILTER (is_upsert AND no_district) AS missing_district,
    count(*) FILTER (is_upsert AND NOT has_point) AS no_point
FROM (SELECT *, change_type = 'upsert' AS is_upsert FROM updates)
GROUP BY ALL
