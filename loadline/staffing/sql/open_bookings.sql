-- uses: capacity_plan
WITH spans AS (
    SELECT project_number, task_key, user_name, min(plan_start)::DATE AS first_day,
        max(plan_complete)::DATE AS last_day, max(estimate) AS estimate
    FROM capacity_plan
    WHERE task_key IS NOT NULL AND user_name IS NOT NULL
    GROUP BY project_number, task_key, user_name
    HAVING count(act_complete) = 0
)
SELECT *, estimate * workdays AS expected_hours
FROM (
    SELECT *, len(list_filter(
        generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY),
        lambda d: isodow(d) <= 5
    )) AS workdays
    FROM spans
    WHERE first_day <= last_day
)
