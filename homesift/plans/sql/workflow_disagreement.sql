-- The ids that exactly one of the two rule sets keeps.
SELECT id, kept_by, offer_type, ppm, age IN (SELECT age FROM latest) AS same_row
FROM (
    SELECT *, 'staged' AS kept_by FROM cleaned
    UNION ALL
    SELECT *, 'regional' FROM latest WHERE is_reported
)
QUALIFY count(*) OVER (PARTITION BY id) = 1
