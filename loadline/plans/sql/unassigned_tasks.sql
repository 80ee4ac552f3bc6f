-- uses: capacity_plan
SELECT * EXCLUDE (user_name, estimate, description) FROM capacity_plan WHERE user_name IS NULL
