SELECT entry_id, count(*) AS copies, sum(hours) AS counted_hours,
    last(hours ORDER BY entered_at, hours) AS latest_hours, max(entered_at) AS last_entered_at,
    count(DISTINCT hours) > 1 AS edited
FROM (SELECT *, coalesce(if(isnan(actual_hours), NULL, actual_hours), 0) AS hours FROM time_entries)
GROUP BY entry_id
HAVING count(*) > 1
