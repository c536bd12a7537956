-- The price per m² of every unique home.
SELECT id, data_pricetotal, data_livingarea, ppm AS price_per_m2 FROM homes
