WITH sums AS (
    SELECT project_number,
        date_trunc('month', work_date)::DATE + if(day(work_date) < 15, 0, 14) AS period_start,
        coalesce(sum(if(isnan(actual_hours), NULL, actual_hours)), 0) AS hours
    FROM time_entries
    WHERE project_number IS NOT NULL AND work_date IS NOT NULL
    GROUP BY ALL
)
SELECT project_number, period_start,
    if(day(period_start) = 1, 'Early', 'Late') || strftime(period_start, ' %B %Y') AS period_label,
    hours,
    if(period_start - lag(period_start) OVER project <= 17, lag(hours) OVER project, 0)
        AS previous_hours,
    sum(hours) OVER project AS running_hours
FROM sums
WINDOW project AS (PARTITION BY project_number ORDER BY period_start)
