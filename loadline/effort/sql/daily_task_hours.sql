-- uses: named_time_entries
SELECT *
FROM (
    SELECT project_full_name, project_number, task_id, work_date, user_name, service_code,
        service_description, task_name, campaign_name, client_name, task_key,
        coalesce(sum(actual_hours), 0) AS actual_hours
    FROM named_time_entries
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
