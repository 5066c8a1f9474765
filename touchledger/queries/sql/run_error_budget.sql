-- Counts each run's errors line by line, and stops at the first line that ends it.
WITH counted AS (
    SELECT *, contains(line_text, '[CRITICAL]') AS is_critical,
           count(*) FILTER (contains(line_text, '[ERROR]') AND NOT is_critical)
               OVER (PARTITION BY log_id, run_no ORDER BY line_no) AS errors,
           CASE WHEN is_critical THEN 'critical' WHEN errors >= 5 THEN 'too_many_errors' END AS verdict
    FROM log_lines_by_run
)
SELECT log_id, run_no, min(line_no) FILTER (verdict IS NOT NULL) AS abort_line_no,
       arg_min(verdict, line_no) FILTER (verdict IS NOT NULL) AS reason,
       coalesce(min(errors) FILTER (verdict IS NOT NULL), max(errors)) AS errors_seen
FROM counted GROUP BY log_id, run_no
