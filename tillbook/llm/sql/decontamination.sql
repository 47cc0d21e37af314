-- uses: document_words
WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 13) AS length,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM items
    WHERE len(words) > 0
), passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - length + 1)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ')
                   FOR i IN generate_series(1, len(words) - length + 1)]) AS phrase
    FROM document_words, (SELECT DISTINCT length FROM windows)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + length)) AS word
    FROM passages JOIN windows USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM document_words LEFT JOIN totals USING (doc_id)
