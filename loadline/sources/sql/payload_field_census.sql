-- uses: fetched_records
WITH outer_fields AS (
    SELECT response_id, endpoint, fetched_at, field, json_extract(record, '/' || field) AS value
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM fetched_records)
), elements AS (
    SELECT *, unnest(json_extract(value, '$[*]')) AS element FROM outer_fields
), fields AS (
    SELECT * FROM outer_fields
    UNION ALL
    SELECT response_id, endpoint, fetched_at, field || '.' || name,
        json_extract(element, '/' || name)
    FROM (SELECT *, unnest(json_keys(element)) AS name FROM elements)
)
SELECT endpoint, field,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
    count(*) AS occurrences, count(DISTINCT response_id) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
