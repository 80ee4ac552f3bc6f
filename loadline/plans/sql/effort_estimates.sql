-- uses: employee_keys, load_timesheets, load_time_entries
WITH owners AS (
    SELECT DISTINCT timesheet_key, user_name
    FROM load_timesheets
    WHERE employee_key IN (SELECT employee_key FROM employee_keys)
), days AS (
    SELECT project_full_name, project_number, task_id, work_date, user_name, service_code,
        service_description, task_name, campaign_name, client_name, task_key,
        coalesce(sum(actual_hours), 0) AS hours
    FROM load_time_entries e
    JOIN owners o ON e.timesheet_key IS NOT DISTINCT FROM o.timesheet_key
    WHERE employee_key IN (SELECT employee_key FROM employee_keys)
    GROUP BY ALL
)
SELECT user_name, task_name, client_name, avg(hours) AS estimate
FROM days
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
