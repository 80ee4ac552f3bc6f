SELECT (3 - bit_count(grouping(client_name, campaign_name, project_number)))::INT AS level,
    client_name, campaign_name, project_number, count(*) AS entries,
    coalesce(sum(if(isnan(actual_hours), NULL, actual_hours)), 0) AS hours,
    count(DISTINCT task_key) AS tasks
FROM time_entries
GROUP BY ROLLUP (client_name, campaign_name, project_number)
