-- How each stated district's homes spread over the outlines.
SELECT *, n_listings / sum(n_listings) OVER (PARTITION BY okres) AS share,
    NOT EXISTS (FROM territory WHERE okres_text = okres AND okres_kod = located_kod) AS conflict
FROM (
    SELECT okres, located_kod, count(*) AS n_listings
    FROM homes
    LEFT JOIN enclosing USING (lat, lon)
    WHERE has_point AND okres IS NOT NULL
    GROUP BY ALL
)
