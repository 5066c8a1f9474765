-- Each log line once, with the number of its run.
SELECT *, count(*) FILTER (contains(line_text, 'Sync started')) OVER (PARTITION BY log_id ORDER BY line_no) AS run_no
FROM (SELECT DISTINCT * FROM loader_logs)
