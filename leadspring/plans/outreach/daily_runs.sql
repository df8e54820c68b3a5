SELECT day::DATE AS run_date, timezone('UTC', day + INTERVAL 9 HOUR) AS run_at
FROM generate_series(TIMESTAMP '2026-03-09', TIMESTAMP '2026-05-18', INTERVAL 1 DAY) AS days(day)
