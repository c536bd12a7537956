-- Every scraped spelling of a district with its frequency, alias and key.
SELECT data_district, count(*) AS n_rows, aliased_district AS okres, okres_norm FROM scrapes GROUP BY ALL
