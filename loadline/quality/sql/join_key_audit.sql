-- uses: sheet_owners, recent_projects, typed_tasks
WITH lefts AS (
    SELECT 'entry_owner' AS link, [timesheet_key] AS key FROM time_entries
    UNION ALL SELECT 'task_completion', [source_project, task_key] FROM project_tasks
    UNION ALL SELECT 'task_assignee', [source_project, task_key] FROM project_tasks
    UNION ALL SELECT 'project_task', [project_number] FROM recent_projects
), rights AS (
    SELECT 'entry_owner' AS link, [timesheet_key] AS key FROM sheet_owners
    UNION ALL SELECT 'task_completion', [source_project, task_key] FROM task_completions
    UNION ALL SELECT 'task_assignee', [source_project, task_key] FROM task_assignments
    UNION ALL SELECT 'project_task', [project_number] FROM typed_tasks
), matched AS (
    SELECT link, (
        SELECT count(*) FROM rights r WHERE r.link = l.link AND r.key IS NOT DISTINCT FROM l.key
    ) AS partners
    FROM lefts l
), orphans AS (
    SELECT r.link
    FROM rights r ANTI JOIN lefts l ON r.link = l.link AND r.key IS NOT DISTINCT FROM l.key
)
SELECT k.link, count(partners) AS left_rows, count(*) FILTER (partners = 0) AS unmatched_left,
    count(*) FILTER (partners > 1) AS multiplied_left,
    (SELECT count(*) FROM orphans o WHERE o.link = k.link) AS unmatched_right,
    coalesce(sum(if(partners = 0, 1, partners)), 0)::BIGINT AS result_rows
FROM (VALUES ('entry_owner'), ('task_completion'), ('task_assignee'), ('project_task')) k (link)
LEFT JOIN matched m ON m.link = k.link
GROUP BY k.link
