-- uses: daily_task_hours, user_task_estimates
SELECT user_name, task_name, estimate, count(*) AS days, avg(actual_hours) AS pooled_mean,
    stddev_samp(actual_hours) AS stddev, min(actual_hours) AS min_hours,
    quantile_cont(actual_hours, 0.5) AS median_hours, quantile_cont(actual_hours, 0.9) AS p90_hours,
    max(actual_hours) AS max_hours
FROM daily_task_hours
JOIN user_task_estimates USING (user_name, task_name)
GROUP BY ALL
