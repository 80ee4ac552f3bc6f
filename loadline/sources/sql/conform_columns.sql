-- uses: typed_tasks
SELECT task_key, * EXCLUDE (task_key) FROM typed_tasks
