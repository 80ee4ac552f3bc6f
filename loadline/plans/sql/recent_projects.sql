-- uses: typed_report
SELECT project_number, min(report_pos) AS report_pos
FROM typed_report
WHERE project_number IS NOT NULL AND first_task_start > TIMESTAMP '2023-03-11'
GROUP BY ALL
