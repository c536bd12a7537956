-- Mean and median price per m² of the reported adverts, once per register spelling of their district.
SELECT rok, upper(kraj_text) AS kraj, offer_type AS typ_nabidky, property_type AS typ_nemovitosti,
    avg(ratio) AS prumer_cena_za_m_kraj, median(ratio) AS median_cena_za_m_kraj
FROM latest
LEFT JOIN (SELECT DISTINCT okres_text, kraj_text, okres_key FROM register) ON district_key = okres_key
WHERE is_reported
GROUP BY rok, kraj_text, offer_type, property_type
