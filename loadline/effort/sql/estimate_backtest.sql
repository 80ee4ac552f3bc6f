-- uses: daily_task_hours
WITH earlier AS (
    SELECT user_name, task_name, avg(hours) AS estimate
    FROM (
        SELECT user_name, task_name, client_name, avg(actual_hours) AS hours
        FROM daily_task_hours
        WHERE work_date < TIMESTAMP '2024-01-01'
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT service_code, count(*) AS test_days, count(estimate) AS covered_days,
    avg(actual_hours) FILTER (estimate IS NOT NULL) AS mean_actual, avg(estimate) AS mean_estimate,
    avg(abs(actual_hours - estimate)) AS mean_abs_error
FROM daily_task_hours
LEFT JOIN earlier USING (user_name, task_name)
WHERE work_date >= TIMESTAMP '2024-01-01'
GROUP BY ALL
