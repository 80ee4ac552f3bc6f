-- The exported tasks with clean numbers and times.
-- uses: stored_times
SELECT source_project, task_key, regexp_replace(project_number, '\.0$', '') AS project_number,
    task_name,
    (SELECT time FROM stored_times WHERE text = t.act_start) AS act_start,
    (SELECT time FROM stored_times WHERE text = t.plan_start) AS plan_start,
    (SELECT time FROM stored_times WHERE text = t.plan_complete) AS plan_complete,
    description
FROM project_tasks t
