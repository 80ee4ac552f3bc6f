-- uses: task_status
WITH periods AS (
    SELECT day AS opens, lead(day) OVER (ORDER BY day) AS closes
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-03-15', INTERVAL 1 DAY) days (day)
    WHERE day(day) IN (1, 15)
)
SELECT opens::DATE AS period_start,
    count(*) FILTER (act_start >= opens AND act_start < closes) AS started,
    count(*) FILTER (act_complete >= opens AND act_complete < closes) AS finished,
    count(*) FILTER (act_start < closes AND coalesce(act_complete >= closes, true)) AS running,
    count(*) FILTER (plan_complete < closes AND coalesce(act_complete >= closes, true)) AS overdue
FROM periods
LEFT JOIN task_status ON true
WHERE closes IS NOT NULL
GROUP BY 1
