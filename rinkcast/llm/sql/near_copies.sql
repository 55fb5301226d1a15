WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[n + 1], words[n + 2], words[n + 3])
        FOR n IN range(greatest(len(words) - 2, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT source, target
    FROM pairs JOIN sizes one ON one.doc_id = source JOIN sizes other ON other.doc_id = target
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
