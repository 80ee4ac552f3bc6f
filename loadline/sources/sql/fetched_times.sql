-- The wall-clock time of every date text in the responses.
-- uses: fetched_records
SELECT text, try_cast(regexp_extract(
    text, '^(\d{4}-\d\d-\d\d($|[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?))(Z|[+-]\d\d:\d\d)?$', 1
) AS TIMESTAMP) AS time
FROM (
    SELECT unnest(json_extract_string(record, [
        'StartDate', 'first_Task_Start_Date', 'actStart', 'planStart', 'planComplete', 'actComplete'
    ])) AS text
    FROM fetched_records
    UNION SELECT unnest(record ->> '$.TimeEntries[*].workDate') FROM fetched_records
)
