-- uses: capacity_plan, user_task_estimates
WITH options AS (
    SELECT *,
        (SELECT avg(estimate) FROM user_task_estimates WHERE task_name = p.task_name) AS task,
        (SELECT avg(estimate) FROM user_task_estimates WHERE user_name = p.user_name) AS person
    FROM (
        SELECT user_name, task_name, count(*) AS plan_rows, max(estimate) AS own
        FROM capacity_plan
        GROUP BY ALL
    ) p
)
SELECT user_name, task_name, plan_rows,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN task IS NOT NULL THEN 'task'
        WHEN person IS NOT NULL THEN 'person' ELSE 'none' END AS basis,
    coalesce(own, task, person) AS estimate
FROM options
