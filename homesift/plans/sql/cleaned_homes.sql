-- The homes that pass every stage.
SELECT id, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district, ppm AS price_per_m2
FROM cleaned
