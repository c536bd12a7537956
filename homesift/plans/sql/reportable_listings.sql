-- The typed adverts that the regional rules keep.
SELECT id AS id_inzerat, createdat AS datum, rok, offer_type AS typ_nabidky, property_type AS typ_nemovitosti,
    price AS cena_celkem, area AS plocha, aliased_district AS okres, okres_norm, data_gpscoord_lat, data_gpscoord_lon,
    ppm AS cena_za_m
FROM latest
WHERE is_reported
