-- uses: unassigned_tasks
SELECT project_number, count(DISTINCT [task_key]) AS unstaffed_tasks, min(plan_start) AS first_start
FROM unassigned_tasks
WHERE plan_start >= TIMESTAMP '2024-03-15' AND plan_start < TIMESTAMP '2024-04-01'
GROUP BY ALL
