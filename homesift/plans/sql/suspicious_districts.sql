-- The first twenty blank or digit-led districts that survive the cleaning.
SELECT DISTINCT data_district FROM logical WHERE regexp_matches(data_district, '^([0-9]|[. ]?$)') ORDER BY ALL LIMIT 20
