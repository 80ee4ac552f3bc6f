-- Rows of documents are numbered upwards from 1, and those of the benchmark downwards from -1.
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT -row_number() OVER (), NULL, item_id::VARCHAR, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), numbered AS (
    SELECT row, item_id, unnest(words) AS word, unnest(range(len(words))) AS start,
        len(words) AS size
    FROM worded
), stretches AS MATERIALIZED (
    SELECT * EXCLUDE (word), list(word) OVER (
        PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM numbered
), item_windows AS (
    SELECT item_id, len(ahead) AS width, array_to_string(ahead, ' ') AS passage
    FROM stretches
    WHERE row < 0 AND len(ahead) = least(size, 13)
), document_windows AS (
    SELECT row, start, array_to_string(ahead[:width], ' ') AS passage
    FROM stretches, (SELECT DISTINCT width FROM item_windows)
    WHERE row > 0
), hits AS (
    SELECT row, count(DISTINCT word) AS hit_words, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT row, item_id, unnest(range(start, start + width)) AS word
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (row)
WHERE row > 0
