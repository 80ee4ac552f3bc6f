-- uses: open_bookings
SELECT a.user_name, a.project_number AS project_a, a.task_key AS task_a,
    b.project_number AS project_b, b.task_key AS task_b,
    greatest(a.first_day, b.first_day, DATE '2024-03-15') AS from_day,
    least(a.last_day, b.last_day, DATE '2024-03-31') AS to_day
FROM open_bookings a
JOIN open_bookings b
    ON a.user_name = b.user_name AND [a.project_number, a.task_key] < [b.project_number, b.task_key]
WHERE from_day <= to_day
