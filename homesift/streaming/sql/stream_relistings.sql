-- Each deletion with the first upsert of its id in the following two weeks.
SELECT DISTINCT ON (gone.update_id)
    gone.update_id AS delete_update_id, gone.id, gone.changed_at AS deleted_at,
    back.update_id AS return_update_id, back.changed_at AS returned_at
FROM (FROM updates WHERE change_type = 'delete' AND NOT no_id) AS gone
LEFT JOIN (FROM updates WHERE change_type = 'upsert') AS back
    ON back.id = gone.id AND back.changed_at > gone.changed_at AND back.changed_at <= gone.changed_at + INTERVAL 14 DAY
ORDER BY back.changed_at, back.update_id
