SELECT DISTINCT timesheet_key, user_name FROM timesheets
