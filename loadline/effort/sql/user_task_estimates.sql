-- uses: client_estimates
SELECT user_name, task_name, avg(estimate) AS estimate, count(*) AS clients
FROM client_estimates
GROUP BY ALL
