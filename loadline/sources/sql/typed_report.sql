-- The exported report with clean numbers and times.
-- uses: stored_times
SELECT report_pos, regexp_replace(project_number, '\.0$', '') AS project_number,
    (SELECT time FROM stored_times WHERE text = r.first_task_start) AS first_task_start
FROM project_report r
