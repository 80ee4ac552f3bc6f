-- uses: load_timesheets, load_time_entries
SELECT * EXCLUDE (entry_id, actual_hours, comments, entered_at),
    if(isnan(actual_hours), NULL, actual_hours) AS actual_hours, 'stored' AS origin
FROM time_entries ANTI JOIN load_timesheets USING (timesheet_key)
UNION ALL
SELECT * EXCLUDE (employee_key, comments), 'fetched'
FROM load_time_entries SEMI JOIN load_timesheets USING (timesheet_key)
