-- uses: sheet_owners
WITH known_days AS (
    SELECT run_id, project_full_name, project_number, task_id, work_date, user_name, service_code,
        service_description, task_name, campaign_name, client_name, task_key,
        coalesce(sum(if(isnan(actual_hours), NULL, actual_hours)), 0) AS hours
    FROM time_entries e
    JOIN sheet_owners o ON e.timesheet_key IS NOT DISTINCT FROM o.timesheet_key
    JOIN plan_runs ON entered_at < as_of
    GROUP BY ALL
), per_client AS (
    SELECT run_id, user_name, task_name, client_name, avg(hours) AS hours
    FROM known_days
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, user_name, task_name, avg(hours) AS estimate, count(*) AS clients
FROM per_client
GROUP BY ALL
