WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS start, len(words) AS n_words
    FROM worded
), shingles AS (
    SELECT DISTINCT row, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM numbered
    QUALIFY start = 0 OR start + 5 <= n_words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row, b.row AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row, doc_id FROM worded
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM worded
JOIN (SELECT row, min(doc_id) AS component_id FROM reached GROUP BY row) USING (row)
LEFT JOIN (SELECT DISTINCT row, size FROM sized) USING (row)
