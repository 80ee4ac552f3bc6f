-- The exact numbers that the sketches of people and tasks per client stand for.
-- uses: named_time_entries
SELECT client_name, work_month, count(*) AS entries, count(DISTINCT user_name) AS people,
    count(DISTINCT task_key) AS tasks
FROM (SELECT *, date_trunc('month', work_date)::DATE AS work_month FROM named_time_entries)
WHERE client_name IS NOT NULL AND work_month IS NOT NULL
GROUP BY client_name, ROLLUP (work_month)
