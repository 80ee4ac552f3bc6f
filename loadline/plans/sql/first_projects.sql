-- uses: recent_projects
SELECT * FROM recent_projects ORDER BY report_pos LIMIT 50
