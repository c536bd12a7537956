-- Unique homes by the quality of their coordinates.
SELECT gps AS category, count(*) AS n FROM verdicts GROUP BY ALL
