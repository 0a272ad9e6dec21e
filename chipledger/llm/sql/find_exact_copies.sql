WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
),
grouped AS (
    SELECT doc_id, normal, count(*) OVER (PARTITION BY normal) AS group_size,
           first_value(doc_id) OVER (PARTITION BY normal ORDER BY code_points DESC, doc_id) AS keep_id
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM grouped
