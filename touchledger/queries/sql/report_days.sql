-- Every day of the reporting window.
SELECT unnest(generate_series(DATE '2025-09-01', DATE '2025-11-30', INTERVAL 1 DAY))::DATE AS report_day
