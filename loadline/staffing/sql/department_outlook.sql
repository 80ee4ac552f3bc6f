-- uses: people, booked_days
SELECT department, period_start, headcount AS people,
    (headcount * workdays * 8)::DOUBLE AS available_hours,
    (
        SELECT coalesce(sum(estimate), 0)
        FROM booked_days b
        JOIN people member USING (user_name)
        WHERE member.department IS NOT DISTINCT FROM d.department
            AND b.period_start = p.period_start
    ) AS booked_hours
FROM (SELECT department, count(*) AS headcount FROM people GROUP BY ALL) d,
    (SELECT period_start, count(*) AS workdays FROM coming_workdays GROUP BY ALL) p
