-- Mean price per m² and count of the cleaned rents and sales.
SELECT offer_type, avg(ratio) AS avg_price_per_m2, count(*) AS count_rows FROM cleaned GROUP BY ALL
