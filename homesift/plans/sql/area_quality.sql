-- Unique homes by the quality of their living area.
SELECT area AS category, count(*) AS n FROM verdicts GROUP BY ALL
