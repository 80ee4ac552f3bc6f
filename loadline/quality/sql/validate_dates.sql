-- uses: stored_times
WITH texts AS (
    SELECT 'first_task_start' AS column_name, first_task_start AS text FROM project_report
    UNION ALL SELECT 'act_start', act_start FROM project_tasks
    UNION ALL SELECT 'plan_start', plan_start FROM project_tasks
    UNION ALL SELECT 'plan_complete', plan_complete FROM project_tasks
    UNION ALL SELECT 'act_complete', act_complete FROM task_completions
), parsed AS (
    SELECT *, try_strptime(regexp_extract(text, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y') AS month_first
    FROM texts
    LEFT JOIN stored_times USING (text)
)
SELECT column_name,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN time IS NOT NULL AND regexp_matches(text, '(Z|[+-]\d\d:\d\d)$') THEN 'zoned'
        WHEN time IS NOT NULL THEN 'plain'
        WHEN month_first IS NOT NULL THEN 'month_first'
        ELSE 'malformed' END AS form,
    count(*) AS value_count, min(coalesce(time, month_first)) AS earliest,
    max(coalesce(time, month_first)) AS latest
FROM parsed
GROUP BY ALL
