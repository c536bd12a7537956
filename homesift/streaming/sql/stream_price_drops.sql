-- The plausible upserts whose price is at most 95 percent of the one before.
SELECT update_id, id, changed_at,
    lag(price::BIGINT) OVER (PARTITION BY id, offer_type ORDER BY changed_at, update_id) AS old_price,
    price::BIGINT AS new_price
FROM updates
WHERE change_type = 'upsert' AND NOT no_id AND is_plausible
QUALIFY 100 * new_price <= 95 * old_price
