WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY body) AS keep_id,
    count(*) OVER (PARTITION BY body) AS group_size,
    doc_id = min(doc_id) OVER (PARTITION BY body) AS kept,
    sha256(body) AS text_sha256
FROM texts
