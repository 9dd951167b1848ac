-- Five nearest other images per current embedding, squared Euclidean distance in double.
WITH rows AS (SELECT DISTINCT ON (image_id, model_version) * FROM image_vectors),
valid AS (
    SELECT * FROM rows
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
),
cur AS (
    SELECT image_id, embedding FROM (
        SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY computed_at DESC, model_version DESC) AS rn
        FROM valid) WHERE rn = 1
),
pairs AS (
    SELECT a.image_id, b.image_id AS neighbor_id,
           list_sum(list_transform(list_zip(a.embedding, b.embedding),
                    lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
    FROM cur a JOIN cur b ON a.image_id <> b.image_id
)
SELECT image_id, neighbor_id, distance, rank::INTEGER AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbor_id) AS rank FROM pairs
) WHERE rank <= 5
