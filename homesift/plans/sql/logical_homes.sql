-- The core columns of the homes that pass every rule except the price bands.
SELECT id, data_offertype, data_type, data_pricetotal, data_livingarea, data_city, data_district FROM logical
