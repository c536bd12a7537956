-- Every dropped raw row with the first rule it fails.
FROM (
    SELECT id, createdat, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district,
        data_gpscoord_lat, data_gpscoord_lon,
        CASE
            WHEN NOT is_home THEN 'not_residential'
            WHEN age NOT IN (SELECT age FROM homes) THEN 'duplicate'
            WHEN NOT is_located THEN 'no_location'
            WHEN NOT is_sized THEN 'bad_area'
            WHEN NOT is_priced THEN 'bad_price'
            WHEN has_numeric_district THEN 'numeric_district'
            WHEN NOT is_offered THEN 'other_offer_type'
            WHEN NOT in_band THEN 'out_of_band'
        END AS reason
    FROM scrapes
)
WHERE reason IS NOT NULL
