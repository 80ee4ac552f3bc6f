-- Everybody who is listed or booked, with their department.
-- uses: open_bookings
SELECT user_name, min(department) AS department
FROM (SELECT user_name, department FROM employees UNION SELECT user_name, NULL FROM open_bookings)
WHERE user_name IS NOT NULL
GROUP BY user_name
