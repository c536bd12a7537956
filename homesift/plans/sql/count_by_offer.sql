-- Homes per offer type before the bands apply.
SELECT data_offertype, count(*) AS count_rows FROM logical GROUP BY ALL
