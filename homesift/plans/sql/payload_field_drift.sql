-- How often each field under `data` has each kind of value, per portal and month.
WITH taken AS (
    SELECT portal, date_trunc('month', fetched_at)::DATE AS fetch_month, record -> '$.data' AS fields,
        count(*) OVER (PARTITION BY portal, fetch_month) AS n_records
    FROM items
    WHERE json_type(record, '$.data') = 'OBJECT'
)
SELECT portal, fetch_month, field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field.type)
        ELSE 'number'
    END AS value_kind,
    count(*) AS n_items,
    count(*) / max(n_records) AS share
FROM taken, json_each(fields) AS field
GROUP BY ALL
