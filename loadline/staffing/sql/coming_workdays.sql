-- The workdays of the next six periods, numbered.
SELECT day::DATE AS day, row_number() OVER (ORDER BY day) AS number,
    make_date(year(day), month(day), if(day(day) < 15, 1, 15)) AS period_start
FROM generate_series(TIMESTAMP '2024-03-15', TIMESTAMP '2024-06-14', INTERVAL 1 DAY) days (day)
WHERE isodow(day) <= 5
