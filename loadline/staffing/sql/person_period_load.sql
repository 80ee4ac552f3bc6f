-- uses: people, booked_days
SELECT user_name, count(days) AS bookings, count(days) - count(estimate) AS unestimated,
    coalesce(sum(estimate * days), 0) AS booked_hours, booked_hours / 88 AS utilization
FROM people
LEFT JOIN (
    SELECT project_number, task_key, user_name, estimate, count(*) AS days
    FROM booked_days
    WHERE period_start = DATE '2024-03-15'
    GROUP BY ALL
) USING (user_name)
GROUP BY user_name
