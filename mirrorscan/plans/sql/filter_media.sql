-- Distinct stored objects whose key ends in an allowed picture extension.
WITH objects AS (
    SELECT DISTINCT ON (image_id) image_id, bucket, object_key FROM images
), ext AS (
    SELECT *, CASE WHEN contains(regexp_extract(object_key, '[^/]*$'), '.')
                   THEN lower(regexp_extract(object_key, '\.([^.]*)$', 1)) END AS extension
    FROM objects
)
SELECT image_id, bucket, object_key, extension FROM ext
WHERE extension IN ('png', 'jpg', 'jpeg', 'gif')
