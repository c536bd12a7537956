-- Per column, the repeated ids that hold more than one value in it.
WITH repeated AS (
    SELECT count(DISTINCT [COLUMNS(* EXCLUDE (id))]) > 1
    FROM listings_raw
    WHERE id IS NOT NULL AND data_type IN ('apartment', 'house')
    GROUP BY id
    HAVING count(*) > 1
)
SELECT column_name, (SELECT count(*) FROM repeated) AS repeated_ids, conflicting_ids,
    conflicting_ids / (SELECT nullif(count(*), 0) FROM repeated) AS conflict_share
FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM repeated) ON * INTO NAME column_name VALUE conflicting_ids)
