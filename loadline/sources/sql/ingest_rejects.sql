-- uses: judged_responses, fetched_records
SELECT response_id, NULL::INT AS position, request_key AS employee_key,
    NULL::VARCHAR AS timesheet_key, status,
    if(outcome IN ('http_error', 'malformed_json'), outcome, 'no_timesheets') AS reject_reason
FROM judged_responses
WHERE endpoint = 'timesheet' AND coalesce(len(records), 0) = 0
UNION ALL
SELECT response_id, position, request_key, record ->> 'TimeSheetKey', 200, 'no_entries'
FROM fetched_records
WHERE endpoint = 'timesheet' AND coalesce(json_array_length(record, 'TimeEntries'), 0) = 0
