-- Unique homes by whether they name a district.
SELECT district AS category, count(*) AS n FROM verdicts GROUP BY ALL
