-- The unique homes with a location and a plausible area.
SELECT id, createdat, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district,
    data_gpscoord_lat, data_gpscoord_lon, url, data_images, data_description
FROM homes
WHERE is_located AND is_sized
