WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, is_item, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
        UNION ALL
        SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT doc_id, item_id, is_item, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[n + 1:n + width], ' ')
            FOR n IN range(len(words) - width + 1)]) AS spelling
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 13)
), hit_words AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.start, found.start + found.width)) AS word
    FROM runs found JOIN runs item USING (spelling)
    WHERE item.is_item AND NOT found.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
