-- uses: fetched_records, fetched_times
SELECT request_key AS employee_key, entry ->> 'timeSheetKey' AS timesheet_key,
    entry ->> 'projectFullName' AS project_full_name, entry ->> 'projectNumber' AS project_number,
    entry ->> 'taskID' AS task_id,
    (SELECT time FROM fetched_times WHERE text = (entry ->> 'workDate')) AS work_date,
    entry ->> 'serviceCode' AS service_code, entry ->> 'serviceDescription' AS service_description,
    entry ->> 'taskName' AS task_name, entry ->> 'campaignName' AS campaign_name,
    entry ->> 'clientName' AS client_name, entry ->> 'taskKey' AS task_key,
    (entry ->> 'actualHours')::DOUBLE AS actual_hours, entry ->> 'comments' AS comments
FROM (
    SELECT request_key, unnest(json_extract(record, '$.TimeEntries[*]')) AS entry
    FROM fetched_records
    WHERE endpoint = 'timesheet' AND is_current
)
