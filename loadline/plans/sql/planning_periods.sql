WITH bounds AS (
    SELECT run_id, as_of, date_trunc('month', as_of)::TIMESTAMP AS this_month,
        this_month + INTERVAL 1 MONTH AS next_month,
        CASE
            WHEN given_start IS NOT NULL AND given_end IS NOT NULL THEN [given_start, given_end]
            WHEN day(as_of) <= 14 THEN [this_month + INTERVAL 14 DAY, next_month - INTERVAL 1 DAY]
            ELSE [next_month, next_month + INTERVAL 13 DAY] END AS period
    FROM plan_runs
)
SELECT run_id, period[1] AS period_start, period[2] AS period_end,
    CASE day(period_start)
        WHEN 1 THEN strftime(period_start, 'Early %B %Y')
        WHEN 15 THEN strftime(period_start, 'Late %B %Y')
        ELSE strftime(period_start, 'On %d%B%Y') END AS period_label,
    as_of - INTERVAL 365 DAY AS cutoff
FROM bounds
