-- Each home's own plausible area, or the median of the closest level that has enough of them.
SELECT id,
    CASE area_source
        WHEN 'stated' THEN donated WHEN 'okres' THEN okres_median WHEN 'kraj' THEN kraj_median ELSE country_median
    END AS filled_area,
    area_source
FROM (
    SELECT id, if(is_sized, area::DOUBLE, NULL) AS donated,
        median(donated) OVER by_okres AS okres_median,
        median(donated) OVER by_kraj AS kraj_median,
        median(donated) OVER by_type AS country_median,
        CASE
            WHEN is_sized THEN 'stated'
            WHEN okres IS NOT NULL AND count(donated) OVER by_okres >= 5 THEN 'okres'
            WHEN kraj IS NOT NULL AND count(donated) OVER by_kraj >= 5 THEN 'kraj'
            WHEN count(donated) OVER by_type >= 1 THEN 'country'
            ELSE 'none'
        END AS area_source
    FROM homes
    WINDOW by_okres AS (PARTITION BY property_type, okres),
        by_kraj AS (PARTITION BY property_type, kraj),
        by_type AS (PARTITION BY property_type)
)
