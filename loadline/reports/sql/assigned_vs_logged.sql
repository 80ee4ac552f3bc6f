-- uses: named_time_entries
WITH assigned AS (
    SELECT DISTINCT source_project AS project_number, task_key, user_name, true AS is_assigned
    FROM task_assignments
), logged AS (
    SELECT project_number, task_key, user_name, count(*) AS entries, sum(actual_hours) AS hours,
        max(work_date) AS last_work
    FROM named_time_entries
    GROUP BY ALL
)
SELECT project_number, task_key, user_name,
    CASE WHEN l.entries IS NULL THEN 'assigned_only' WHEN is_assigned THEN 'both'
        ELSE 'logged_only' END AS status,
    coalesce(l.entries, 0) AS entries, coalesce(l.hours, 0) AS hours, last_work
FROM assigned
FULL JOIN logged l USING (project_number, task_key, user_name)
WHERE project_number IS NOT NULL AND task_key IS NOT NULL AND user_name IS NOT NULL
