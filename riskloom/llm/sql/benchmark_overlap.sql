WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' '))) AS passage
    FROM texts
    WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS place, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (passage, size)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON found.doc_id = id
WHERE NOT is_item
