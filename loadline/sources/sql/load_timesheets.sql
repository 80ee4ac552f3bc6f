-- uses: fetched_records, fetched_times
SELECT request_key AS employee_key, position, record ->> 'TimeSheetKey' AS timesheet_key,
    record ->> 'UserName' AS user_name,
    (SELECT time::DATE FROM fetched_times WHERE text = (record ->> 'StartDate')) AS start_date,
    coalesce(json_array_length(record, 'TimeEntries'), 0)::BIGINT AS entry_count
FROM fetched_records
WHERE endpoint = 'timesheet' AND is_current
