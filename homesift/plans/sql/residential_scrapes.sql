-- Every scrape of an apartment or house.
SELECT id, createdat, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district,
    data_gpscoord_lat, data_gpscoord_lon, url, data_images, data_description
FROM scrapes
WHERE is_home
