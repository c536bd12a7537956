-- Each cleaned home against the quartiles of its district, year and type.
SELECT id, ppm, low / 1e6 AS q1, high / 1e6 AS q3,
    CASE
        WHEN low IS NULL THEN 'unjudged'
        WHEN 2 * (low - millionths) > 3 * (high - low) THEN 'low'
        WHEN 2 * (millionths - high) > 3 * (high - low) THEN 'high'
        ELSE 'usual'
    END AS verdict
FROM cleaned
LEFT JOIN (
    SELECT okres, rok, offer_type, property_type,
        quantile_cont(millionths::DOUBLE, 0.25) AS low, quantile_cont(millionths::DOUBLE, 0.75) AS high
    FROM cleaned
    GROUP BY ALL
    HAVING count(*) >= 5
) USING (okres, rok, offer_type, property_type)
