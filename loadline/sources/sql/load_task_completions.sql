-- uses: fetched_records, fetched_times
SELECT request_key AS source_project, record ->> 'taskKey' AS task_key,
    (SELECT time FROM fetched_times WHERE text = (record ->> 'actComplete')) AS act_complete
FROM fetched_records
WHERE endpoint = 'task' AND is_current
