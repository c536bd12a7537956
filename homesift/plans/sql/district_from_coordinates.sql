-- The outline and region of each unmatched home with a point.
SELECT id, located_kod AS okres_kod,
    (SELECT min(upper(kraj_text)) FROM territory WHERE territory.okres_kod = located_kod) AS found_kraj
FROM homes
LEFT JOIN enclosing USING (lat, lon)
WHERE has_point AND okres IS NULL
