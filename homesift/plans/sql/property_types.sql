-- The property types among the raw adverts.
SELECT data_type FROM scrapes GROUP BY ALL
