-- uses: tasks_from_period_end
SELECT DISTINCT project_number FROM tasks_from_period_end
