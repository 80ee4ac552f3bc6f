-- uses: sheet_owners
SELECT e.* EXCLUDE (actual_hours, comments, entered_at),
    if(isnan(actual_hours), NULL, actual_hours) AS actual_hours, user_name
FROM time_entries e
LEFT JOIN sheet_owners o ON e.timesheet_key IS NOT DISTINCT FROM o.timesheet_key
