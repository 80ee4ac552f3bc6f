WITH listed AS (
    SELECT lower(trim(regexp_replace(user_name, ' +', ' ', 'g'), ' ')) AS loose_name,
        min(user_name) AS listed_name
    FROM employees
    GROUP BY 1
)
SELECT user_name, count(*) AS assignments, listed_name
FROM task_assignments
JOIN listed ON loose_name = lower(trim(regexp_replace(user_name, ' +', ' ', 'g'), ' '))
ANTI JOIN employees USING (user_name)
GROUP BY ALL
