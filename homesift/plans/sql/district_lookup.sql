-- Each distinct district and region, and whether another one has the same key.
SELECT *, count(okres_norm) OVER (PARTITION BY okres_norm) > 1 AS ambiguous
FROM (SELECT DISTINCT okres_text, kraj_text, okres_key AS okres_norm FROM register)
