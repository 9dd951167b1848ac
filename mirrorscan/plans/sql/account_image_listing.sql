-- Each owner's images, newest registration first (nulls last), then by id.
WITH objects AS (
    SELECT DISTINCT ON (image_id) image_id, owner_id, object_key, registered_at FROM images
)
SELECT o.owner_id, upper(trim(a.handle)) AS handle, o.image_id, o.object_key, o.registered_at,
       row_number() OVER (PARTITION BY o.owner_id ORDER BY o.registered_at DESC NULLS LAST, o.image_id)::INTEGER
           AS list_position
FROM objects o LEFT JOIN accounts a ON a.account_id = o.owner_id
WHERE o.owner_id IS NOT NULL
