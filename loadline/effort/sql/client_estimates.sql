-- uses: daily_task_hours
SELECT user_name, task_name, client_name, avg(actual_hours) AS estimate, count(*) AS days
FROM daily_task_hours
GROUP BY ALL
