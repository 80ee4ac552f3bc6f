-- The assignees in every good response.
-- uses: fetched_records
SELECT response_id, is_current, request_key AS source_project, assignee ->> 'taskKey' AS task_key,
    assignee ->> 'userName' AS user_name
FROM (
    SELECT *, unnest(json_extract(record, '$.taskUser[*]')) AS assignee
    FROM fetched_records
    WHERE endpoint = 'tasks'
)
