-- uses: task_status
SELECT task_name, count(*) AS tasks, avg(hours) AS mean_hours, median(hours) AS median_hours,
    max(hours) AS max_hours
FROM (
    SELECT t.source_project, t.task_key, t.task_name,
        coalesce(sum(if(isnan(actual_hours), NULL, actual_hours)), 0) AS hours
    FROM task_status t
    JOIN time_entries e ON e.project_number = t.source_project AND e.task_key = t.task_key
    WHERE state = 'finished'
    GROUP BY ALL
)
GROUP BY ALL
