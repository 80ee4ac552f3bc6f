-- uses: named_time_entries
SELECT date_trunc('month', work_date)::DATE AS work_month,
    CASE
        WHEN user_name IS NULL THEN 'user_name'
        WHEN work_date IS NULL THEN 'work_date'
        WHEN project_number IS NULL THEN 'project_number'
        WHEN project_full_name IS NULL THEN 'project_full_name'
        WHEN client_name IS NULL THEN 'client_name'
        WHEN campaign_name IS NULL THEN 'campaign_name'
        WHEN task_key IS NULL THEN 'task_key'
        WHEN task_id IS NULL THEN 'task_id'
        WHEN task_name IS NULL THEN 'task_name'
        WHEN service_code IS NULL THEN 'service_code'
        WHEN service_description IS NULL THEN 'service_description'
        ELSE 'kept' END AS cause,
    count(*) AS entries, count(*) - count(actual_hours) AS entries_without_hours,
    coalesce(sum(actual_hours), 0) AS hours
FROM named_time_entries
GROUP BY ALL
