WITH RECURSIVE document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM document_words
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
intersections AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT source, target
    FROM intersections JOIN sizes AS a ON a.doc_id = source JOIN sizes AS b ON b.doc_id = target
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
