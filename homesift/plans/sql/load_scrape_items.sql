-- Each scraper item once, with its outcome and the advert columns of its record.
SELECT item_id, outcome,
    record ->> '$.id' AS id,
    record ->> '$.createdAt' AS createdat,
    record ->> '$.data.offerType' AS data_offertype,
    record ->> '$.data.type' AS data_type,
    record ->> '$.data.priceTotal' AS data_pricetotal,
    record ->> '$.data.livingArea' AS data_livingarea,
    record ->> '$.data.city' AS data_city,
    record ->> '$.data.district' AS data_district,
    record ->> '$.data.gpsCoord.lat' AS data_gpscoord_lat,
    record ->> '$.data.gpsCoord.lon' AS data_gpscoord_lon,
    record ->> '$.url' AS url,
    record ->> '$.data.description' AS data_description
FROM items
