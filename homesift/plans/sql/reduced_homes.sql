-- The core columns of the unique homes with a location and a plausible area.
SELECT id, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district
FROM homes
WHERE is_located AND is_sized
