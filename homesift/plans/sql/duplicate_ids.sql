-- The ids with more than one residential scrape.
FROM (SELECT id, count(*) AS count_duplicate FROM scrapes WHERE is_home GROUP BY ALL) WHERE count_duplicate > 1
