-- The reported adverts, once per register spelling of their district.
SELECT id AS id_inzerat, rok, offer_type AS typ_nabidky, property_type AS typ_nemovitosti,
    price AS cena_celkem, area AS plocha, ppm AS cena_za_m, okres_text AS okres_stat, kraj_text
FROM latest
LEFT JOIN (SELECT DISTINCT okres_text, kraj_text, okres_key FROM register) ON district_key = okres_key
WHERE is_reported
