-- uses: booked_days
SELECT user_name, min(day) AS from_day, max(day) AS to_day, count(*) AS workdays,
    max(hours) AS peak_hours, sum(hours) AS booked_hours
FROM (
    SELECT user_name, day, sum(estimate) AS hours,
        number - row_number() OVER (PARTITION BY user_name ORDER BY day) AS run
    FROM booked_days
    GROUP BY user_name, day, number
    HAVING round(sum(estimate), 6) > 8
)
GROUP BY user_name, run
