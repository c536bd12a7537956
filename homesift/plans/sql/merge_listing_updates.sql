-- The deciding upserts, and the latest scrapes of the ids that no update decides.
SELECT id, createdat, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district,
    data_gpscoord_lat, data_gpscoord_lon, update_id
FROM (
    FROM deciding WHERE change_type = 'upsert'
    UNION ALL
    FROM latest ANTI JOIN deciding USING (id) WHERE id IS NOT NULL
)
