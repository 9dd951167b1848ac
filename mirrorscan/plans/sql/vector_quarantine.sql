-- Distinct embedding rows that cannot be stored, with the first reason that applies.
WITH rows AS (SELECT DISTINCT ON (image_id, model_version) * FROM image_vectors),
flagged AS (
    SELECT image_id, model_version, computed_at,
           CASE WHEN embedding IS NULL THEN 'null'
                WHEN len(embedding) <> 64 THEN 'wrong_length'
                WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
                WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero' END AS reason
    FROM rows
)
SELECT * FROM flagged WHERE reason IS NOT NULL
