-- Unique homes by the quality of their price.
SELECT price AS category, count(*) AS n FROM verdicts GROUP BY ALL
