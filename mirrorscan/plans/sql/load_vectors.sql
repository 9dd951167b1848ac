-- One current valid embedding per image: latest computed_at, then larger model_version.
WITH rows AS (SELECT DISTINCT ON (image_id, model_version) * FROM image_vectors),
valid AS (
    SELECT * FROM rows
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
)
SELECT image_id, model_version, embedding, computed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY computed_at DESC, model_version DESC) AS rn
    FROM valid
) WHERE rn = 1
