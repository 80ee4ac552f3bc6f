-- uses: capacity_plan
SELECT * FROM capacity_plan WHERE plan_start >= TIMESTAMP '2024-03-31'
