-- The share of unusable values per portal, month and field, against the month before.
WITH counts AS (
    SELECT portal, month_start AS scrape_month, field_name, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad
    FROM (
        SELECT portal, month_start,
            unnest(['price', 'area', 'district', 'point']) AS field_name,
            unnest([price IS NULL, area IS NULL, no_district, NOT has_point]) AS bad
        FROM scrapes
        WHERE is_home AND created_at IS NOT NULL
    )
    GROUP BY ALL
)
SELECT this.*, this.n_bad / this.n_rows AS bad_share, past.n_bad / past.n_rows AS previous_share,
    (
        this.n_rows >= 10 AND past.n_rows >= 10
        AND 4 * (this.n_bad * past.n_rows - past.n_bad * this.n_rows) > this.n_rows * past.n_rows
    ) IS TRUE AS jumped
FROM counts AS this
LEFT JOIN counts AS past
    ON past.portal IS NOT DISTINCT FROM this.portal
    AND past.field_name = this.field_name
    AND past.scrape_month + INTERVAL 1 MONTH = this.scrape_month
