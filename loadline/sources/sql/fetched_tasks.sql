-- The typed task records of every good response.
-- uses: fetched_records, fetched_times
SELECT response_id, is_current, request_key AS source_project, position,
    record ->> 'taskKey' AS task_key,
    regexp_replace(record ->> 'projectNumber', '\.0$', '') AS project_number,
    record ->> 'taskName' AS task_name,
    (SELECT time FROM fetched_times WHERE text = (record ->> 'actStart')) AS act_start,
    (SELECT time FROM fetched_times WHERE text = (record ->> 'planStart')) AS plan_start,
    (SELECT time FROM fetched_times WHERE text = (record ->> 'planComplete')) AS plan_complete,
    record ->> 'description' AS description
FROM fetched_records
WHERE endpoint = 'tasks'
