WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT number, kind, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS spelling
    FROM split JOIN sizes ON kind = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT document.number, item.id AS item_id,
        unnest(range(document.start, document.start + document.size)) AS word
    FROM windows document JOIN windows item USING (spelling)
    WHERE document.kind = 'document' AND item.kind = 'item'
), found AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.number IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON split.number = found.number
WHERE kind = 'document'
