-- Outcome of each distinct takedown request, in order of (requested_at, request_id).
WITH objects AS (SELECT DISTINCT ON (image_id) image_id, owner_id FROM images),
requests AS (SELECT DISTINCT ON (request_id) * FROM takedown_requests),
joined AS (
    SELECT r.request_id, r.image_id, r.requester_id, r.requested_at,
           o.image_id IS NOT NULL AS stored, o.owner_id,
           (o.owner_id IS NOT NULL AND o.owner_id = r.requester_id) AS qualifies
    FROM requests r LEFT JOIN objects o ON o.image_id = r.image_id
),
ranked AS (
    SELECT *, CASE WHEN qualifies THEN row_number() OVER (
                  PARTITION BY image_id, qualifies ORDER BY requested_at, request_id) END AS nth
    FROM joined
)
SELECT request_id, image_id, requester_id,
       CASE WHEN image_id IS NULL OR NOT stored THEN 'unknown_image'
            WHEN NOT qualifies THEN 'not_owner'
            WHEN nth > 1 THEN 'already_removed'
            ELSE 'removed' END AS outcome
FROM ranked
