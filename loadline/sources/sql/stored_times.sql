-- The wall-clock time of every date text in the export.
SELECT text, try_cast(regexp_extract(
    text, '^(\d{4}-\d\d-\d\d($|[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?))(Z|[+-]\d\d:\d\d)?$', 1
) AS TIMESTAMP) AS time
FROM (
    SELECT first_task_start AS text FROM project_report
    UNION SELECT unnest([act_start, plan_start, plan_complete]) FROM project_tasks
    UNION SELECT act_complete FROM task_completions
)
