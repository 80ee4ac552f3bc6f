-- uses: daily_task_hours
SELECT task_name, count(*) AS people, sum(own_days)::BIGINT AS days,
    first(user_name ORDER BY own_days DESC, user_name) AS key_person,
    max(own_days) / sum(own_days) AS share
FROM (SELECT task_name, user_name, count(*) AS own_days FROM daily_task_hours GROUP BY ALL)
GROUP BY task_name
