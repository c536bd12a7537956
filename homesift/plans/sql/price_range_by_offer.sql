-- The range and mean of the price per m² of the cleaned rents and sales.
SELECT offer_type, min(ppm) AS min_price_per_m2, max(ppm) AS max_price_per_m2, avg(ratio) AS avg_price_per_m2
FROM cleaned
GROUP BY ALL
