-- uses: fetched_tasks
SELECT * EXCLUDE (response_id, is_current) FROM fetched_tasks WHERE is_current
