-- For every run day, the latest day that each feed had delivered and the range still to request.
WITH delivered AS (
    SELECT 'visits' AS feed, export_day, visit_ts::DATE AS day FROM typed_visit_lines
    UNION
    SELECT feed, export_day, cost_day FROM typed_cost_lines
), runs AS (
    SELECT unnest(['visits', 'ad_costs', 'keyword_costs']) AS feed, day::DATE AS run_day
    FROM generate_series(DATE '2025-08-30', DATE '2025-12-01', INTERVAL 1 DAY) AS days(day)
), latest AS (
    SELECT *, (SELECT max(day) FROM delivered WHERE feed = runs.feed AND export_day <= run_day) AS latest_day FROM runs
)
SELECT *, coalesce(latest_day, CASE feed WHEN 'visits' THEN run_day - 360 ELSE DATE '2025-01-01' END) AS range_start,
       run_day - 1 AS range_end, range_start < range_end AS is_pending
FROM latest
