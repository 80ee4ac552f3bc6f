-- uses: planning_periods
SELECT run_id, variable, strftime(time, '%Y-%m-%d %H:%M:%S') AS value
FROM (
    SELECT run_id, unnest(['Start', 'End', 'Period Hours']) AS variable,
        unnest([period_start, period_end, NULL]) AS time
    FROM planning_periods
)
