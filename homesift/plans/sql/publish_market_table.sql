-- The cleaned homes, typed and with district and region.
SELECT id, created_at, rok, offer_type, property_type, okres, kraj,
    price::BIGINT AS price, area::INTEGER AS area, ppm AS price_per_m2, lat, lon
FROM cleaned
