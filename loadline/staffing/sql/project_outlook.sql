-- uses: recent_projects, booked_days
WITH logged AS (
    SELECT regexp_replace(project_number, '\.0$', '') AS project_number, sum(actual_hours) AS hours
    FROM time_entries
    WHERE NOT isnan(actual_hours)
    GROUP BY 1
), coming AS (
    SELECT project_number, task_key, user_name, sum(estimate) AS hours FROM booked_days GROUP BY ALL
)
SELECT project_number, coalesce(max(logged.hours), 0) AS logged_hours, count(task_key) AS bookings,
    count(task_key) - count(coming.hours) AS unestimated,
    coalesce(sum(coming.hours), 0) AS booked_hours
FROM recent_projects
LEFT JOIN logged USING (project_number)
LEFT JOIN coming USING (project_number)
GROUP BY project_number
