-- uses: fetched_records
SELECT request_key AS page, position, record ->> 'employeeKey' AS employee_key
FROM fetched_records
WHERE endpoint = 'employee' AND is_current
