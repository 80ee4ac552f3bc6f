-- uses: fetched_records, fetched_times
SELECT row_number() OVER (ORDER BY request_key, position) - 1 AS report_pos,
    regexp_replace(record ->> 'project_Number', '\.0$', '') AS project_number,
    time AS first_task_start
FROM fetched_records
LEFT JOIN fetched_times ON text = (record ->> 'first_Task_Start_Date')
WHERE endpoint = 'report' AND is_current
