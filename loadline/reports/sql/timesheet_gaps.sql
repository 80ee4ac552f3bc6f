SELECT employee_key, monday + 7 AS first_week, next_monday - 7 AS last_week,
    (next_monday - monday) // 7 - 1 AS weeks
FROM (
    SELECT *, lead(monday) OVER (PARTITION BY employee_key ORDER BY monday) AS next_monday
    FROM (
        SELECT DISTINCT employee_key, date_trunc('week', start_date)::DATE AS monday FROM timesheets
    )
)
WHERE next_monday - monday > 7
