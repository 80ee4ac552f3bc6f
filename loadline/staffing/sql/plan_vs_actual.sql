-- uses: planning_periods, typed_report, tasks_with_assignees, estimates_as_of_runs
-- uses: named_time_entries
WITH runs AS (
    SELECT run_id, as_of, cutoff, period_start::DATE AS opens, period_end::DATE AS closes
    FROM planning_periods JOIN plan_runs USING (run_id)
), spans AS (
    SELECT run_id, project_number, task_key, user_name, opens, closes, max(estimate) AS estimate,
        min(plan_start)::DATE AS first_day, max(plan_complete)::DATE AS last_day
    FROM runs
    JOIN typed_report ON first_task_start > cutoff
    JOIN tasks_with_assignees USING (project_number)
    LEFT JOIN estimates_as_of_runs USING (run_id, user_name, task_name)
    WHERE task_key IS NOT NULL AND user_name IS NOT NULL
        AND regexp_matches(task_name, '[Cc}]lient') IS NOT TRUE
    GROUP BY run_id, project_number, task_key, user_name, opens, closes
    HAVING count(*) FILTER (act_complete < as_of) = 0
), booked AS (
    SELECT * FROM (
        SELECT *, len(list_filter(generate_series(
            greatest(first_day, opens)::TIMESTAMP, least(last_day, closes)::TIMESTAMP,
            INTERVAL 1 DAY
        ), lambda d: isodow(d) <= 5)) AS workdays
        FROM spans
        WHERE first_day <= last_day
    )
    WHERE workdays > 0
), logged AS (
    SELECT run_id, regexp_replace(e.project_number, '\.0$', '') AS project_number, task_key,
        user_name, sum(if(isnan(actual_hours), NULL, actual_hours)) AS hours
    FROM named_time_entries e
    JOIN runs ON work_date::DATE BETWEEN opens AND closes
    WHERE user_name IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, user_name, coalesce(sum(estimate * workdays), 0) AS planned_hours,
    count(workdays) - count(estimate) AS unestimated, coalesce(sum(hours), 0) AS logged_hours,
    coalesce(sum(hours) FILTER (workdays IS NULL), 0) AS unplanned_hours
FROM booked
FULL JOIN logged USING (run_id, project_number, task_key, user_name)
GROUP BY ALL
