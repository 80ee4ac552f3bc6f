WITH key_days AS (
    SELECT DISTINCT user_name, employee_key, day::DATE AS day
    FROM employees,
        generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) days (day)
    WHERE user_name IS NOT NULL AND isodow(day) <= 5
), contracted_days AS (
    SELECT d.*, CASE
        WHEN terms_id IS NULL THEN 8
        WHEN day > leaving_date OR isnan(day_hours[isodow(day)]) THEN 0
        ELSE greatest(day_hours[isodow(day)], 0) END AS contracted
    FROM key_days d
    LEFT JOIN work_terms t ON t.employee_key = d.employee_key AND valid_from <= day
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_name, d.employee_key, day ORDER BY valid_from DESC, terms_id DESC
    )
), absent_days AS (
    SELECT d.*, max(CASE
        WHEN absence_id IS NULL THEN 0
        WHEN hours_per_day IS NULL OR isnan(hours_per_day) THEN contracted
        ELSE least(greatest(hours_per_day, 0), contracted) END) AS absent
    FROM contracted_days d
    LEFT JOIN absences a ON a.employee_key = d.employee_key AND day BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT user_name, make_date(year(day), month(day), if(day(day) < 15, 1, 15)) AS period_start,
    sum(contracted) AS contracted_hours, sum(absent) AS absent_hours,
    contracted_hours - absent_hours AS available_hours
FROM absent_days
GROUP BY user_name, period_start
