-- uses: daily_task_hours
SELECT d.*, q1 - 3 * (q3 - q1) AS low_limit, q3 + 3 * (q3 - q1) AS high_limit
FROM daily_task_hours d
JOIN (
    SELECT task_name, quantile_cont(actual_hours, 0.25) AS q1,
        quantile_cont(actual_hours, 0.75) AS q3
    FROM daily_task_hours
    GROUP BY ALL
) USING (task_name)
WHERE actual_hours < low_limit OR actual_hours > high_limit
