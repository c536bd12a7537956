-- Each region's median over the twelve months up to each month.
SELECT calendar.*, count(*) FILTER (month_start = end_month) AS n_month,
    count(ratio) AS n_trailing, median(ratio) AS median_ppm
FROM (
    SELECT kraj, offer_type,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS end_month
    FROM cleaned
    GROUP BY kraj, offer_type
) AS calendar
LEFT JOIN cleaned
    ON cleaned.kraj IS NOT DISTINCT FROM calendar.kraj
    AND cleaned.offer_type = calendar.offer_type
    AND month_start BETWEEN end_month - INTERVAL 11 MONTH AND end_month
GROUP BY ALL
