-- uses: fetched_records
SELECT 'stored' AS batch, source_project, task_key, task_name, plan_start, description,
    NULL::VARCHAR AS priority, NULL::DOUBLE AS perc_comp
FROM project_tasks
UNION ALL
SELECT strftime(fetched_at, '%Y-%m-%d'), request_key, record ->> 'taskKey', record ->> 'taskName',
    record ->> 'planStart', record ->> 'description', record ->> 'priority',
    (record ->> 'percComp')::DOUBLE
FROM fetched_records
WHERE endpoint = 'tasks'
