-- The saved copies that remain after all requested runs have been published.
-- uses: planning_periods, typed_report, tasks_with_assignees, user_task_estimates
WITH survivors AS (
    SELECT *
    FROM planning_periods
    QUALIFY 1 = row_number() OVER (
        PARTITION BY period_start::DATE ORDER BY cutoff DESC, run_id DESC
    )
), planned AS (
    SELECT run_id, project_number, plan_start, estimate
    FROM (
        SELECT DISTINCT run_id, project_number
        FROM survivors
        JOIN typed_report ON first_task_start > cutoff AND project_number IS NOT NULL
    )
    LEFT JOIN tasks_with_assignees USING (project_number)
    LEFT JOIN user_task_estimates USING (user_name, task_name)
    WHERE regexp_matches(task_name, '[Cc}]lient') IS NOT TRUE
)
SELECT s.period_start::DATE AS period_start, period_label, run_id,
    count(project_number) AS plan_rows,
    count(DISTINCT project_number) FILTER (
        plan_start >= s.period_start AND plan_start >= s.period_end
    ) AS watched_projects,
    coalesce(sum(estimate), 0) AS estimate_total
FROM survivors s
LEFT JOIN planned USING (run_id)
GROUP BY 1, 2, 3
