-- The Kaplan-Meier curve of the homes that first appear in the change feed.
WITH starts AS (
    SELECT DISTINCT ON (id) *
    FROM updates ANTI JOIN listings_raw USING (id)
    WHERE change_type = 'upsert' AND NOT no_id
    ORDER BY changed_at, update_id
), lives AS (
    SELECT offer_type, property_type, changed_at AS started_at, (
        SELECT min(later.changed_at) FROM listing_updates AS later
        WHERE later.id = starts.id AND later.change_type = 'delete' AND later.changed_at > starts.changed_at
    ) AS withdrawn_at
    FROM starts
    WHERE is_home AND is_offered
), by_day AS (
    SELECT offer_type, property_type,
        ((epoch_us(coalesce(withdrawn_at, horizon)) - epoch_us(started_at)) // 86400000000)::INTEGER AS n_days,
        count(withdrawn_at) AS n_withdrawn,
        count(*) - count(withdrawn_at) AS n_open
    FROM lives, (SELECT max(changed_at) AS horizon FROM listing_updates)
    GROUP BY ALL
), at_risk AS (
    SELECT *, sum(n_withdrawn + n_open) OVER (PARTITION BY offer_type, property_type ORDER BY n_days DESC)::BIGINT AS n_at_risk
    FROM by_day
)
SELECT offer_type, property_type, n_days, n_at_risk, n_withdrawn, n_open,
    product(1 - n_withdrawn / n_at_risk) OVER (PARTITION BY offer_type, property_type ORDER BY n_days) AS still_listed_share
FROM at_risk
