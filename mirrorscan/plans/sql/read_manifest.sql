-- One row per listed (bucket, object_key): bucket is the listing name up to its
-- first '/', the key is the line without surrounding spaces, tabs and line ends.
SELECT bucket, object_key, count(*)::BIGINT AS n_lines
FROM (
    SELECT split_part(list_name, '/', 1) AS bucket,
           regexp_replace(line_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS object_key
    FROM manifest_lines
)
WHERE length(object_key) > 0
GROUP BY bucket, object_key
