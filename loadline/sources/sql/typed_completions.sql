-- The exported completions with times.
-- uses: stored_times
SELECT source_project, task_key,
    (SELECT time FROM stored_times WHERE text = c.act_complete) AS act_complete
FROM task_completions c
