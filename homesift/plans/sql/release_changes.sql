-- The cleaned homes that differ once the upserts count as further scrapes.
WITH refreshed AS (
    FROM judged
    WHERE age IN (SELECT min(age) FROM judged WHERE is_home AND (NOT is_update OR change_type = 'upsert') GROUP BY id)
        AND is_logical AND in_band
)
SELECT
    coalesce(a.id, b.id) AS id,
    CASE WHEN a.age IS NULL THEN 'added' WHEN b.age IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(',',
        if(a.data_offertype IS DISTINCT FROM b.data_offertype, 'data_offertype', NULL),
        if(a.data_type IS DISTINCT FROM b.data_type, 'data_type', NULL),
        if(a.data_pricetotal IS DISTINCT FROM b.data_pricetotal, 'data_pricetotal', NULL),
        if(a.data_livingarea IS DISTINCT FROM b.data_livingarea, 'data_livingarea', NULL),
        if(a.data_city IS DISTINCT FROM b.data_city, 'data_city', NULL),
        if(a.data_district IS DISTINCT FROM b.data_district, 'data_district', NULL)
    ) END AS changed_columns,
    a.ppm AS old_ppm,
    b.ppm AS new_ppm
FROM cleaned AS a FULL JOIN refreshed AS b ON a.id IS NOT DISTINCT FROM b.id
WHERE changed_columns IS DISTINCT FROM ''
