-- The age of the newest visit, in total and per channel.
SELECT grouping(last_source) = 1 AS is_total, last_source AS source, max(visit_ts) AS newest_ts,
       date_diff('second', newest_ts, TIMESTAMP '2025-12-01 02:00:00') / 86400 AS age_days,
       CASE WHEN age_days <= 1.5 THEN 'ok' WHEN age_days <= 3 THEN 'warning' ELSE 'error' END AS status
FROM report_visits GROUP BY ROLLUP (last_source)
