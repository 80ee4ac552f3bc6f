-- The recent projects according to the current report responses.
-- uses: load_project_report
SELECT DISTINCT project_number
FROM load_project_report
WHERE project_number IS NOT NULL AND first_task_start > TIMESTAMP '2023-03-11'
