-- Each person's hours per half-month, and those saved after its last day.
-- uses: sheet_owners
SELECT user_name, period_start, count(*) AS entries, sum(logged) AS hours,
    count(*) FILTER (is_late) AS late_entries, sum(if(is_late, logged, 0)) AS late_hours
FROM (
    SELECT user_name, coalesce(if(isnan(actual_hours), NULL, actual_hours), 0) AS logged,
        date_trunc('month', work_date)::DATE + if(day(work_date) < 15, 0, 14) AS period_start,
        if(day(work_date) < 15, period_start + 13, last_day(work_date)) AS period_end,
        entered_at::DATE > period_end AS is_late
    FROM time_entries e
    LEFT JOIN sheet_owners o ON e.timesheet_key IS NOT DISTINCT FROM o.timesheet_key
    WHERE work_date IS NOT NULL
)
GROUP BY user_name, period_start
