-- uses: task_status
SELECT task_name, count(*) AS tasks, count(*) FILTER (delay > 0) AS late_tasks,
    median(delay) AS median_delay, max(delay) AS max_delay
FROM (SELECT task_name, act_complete::DATE - plan_complete::DATE AS delay FROM task_status)
WHERE delay IS NOT NULL
GROUP BY ALL
