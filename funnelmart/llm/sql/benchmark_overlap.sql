WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_starts AS (
    SELECT item_id, words, least(len(words), 10) AS width,
           unnest(range(greatest(len(words) - 9, 1))) AS start
    FROM items WHERE len(words) > 0
), windows AS (
    SELECT DISTINCT item_id, width, words[start + 1:start + width] AS passage FROM item_starts
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
), ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words
), stretches AS (
    SELECT doc_id, start, words, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM ahead
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + w.width)) AS place
    FROM stretches s JOIN windows w ON s.width = w.width AND s.words[1:s.width] = w.passage
), summary AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN summary USING (doc_id)
