-- uses: lowered_documents
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY text) AS kept,
       sha256(text) AS text_sha256,
       CASE WHEN count(*) OVER (PARTITION BY strlen(text)) = 1 THEN 'length'
            WHEN count(*) OVER (PARTITION BY strlen(text), left(text, 64)) = 1 THEN 'prefix'
            ELSE 'content' END AS settled_by
FROM lowered_documents
