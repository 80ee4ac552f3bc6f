-- uses: judged_responses, fetched_tasks
WITH ages AS (
    SELECT response_id,
        row_number() OVER (project ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM judged_responses
    WHERE endpoint = 'tasks' AND outcome = 'good'
    WINDOW project AS (PARTITION BY request_key)
    QUALIFY count(*) OVER project > 1
), listed AS (
    SELECT *
    FROM fetched_tasks
    JOIN ages USING (response_id)
    WHERE task_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, task_key ORDER BY position) = 1
)
SELECT source_project, task_key,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.task_name AS old_task_name, n.task_name AS new_task_name,
    o.plan_start AS old_plan_start, n.plan_start AS new_plan_start,
    o.plan_complete AS old_plan_complete, n.plan_complete AS new_plan_complete
FROM (SELECT * FROM listed WHERE age = 2) o
FULL JOIN (SELECT * FROM listed WHERE age = 1) n USING (source_project, task_key)
WHERE o.age IS NULL OR n.age IS NULL OR o.task_name IS DISTINCT FROM n.task_name
    OR o.plan_start IS DISTINCT FROM n.plan_start
    OR o.plan_complete IS DISTINCT FROM n.plan_complete
