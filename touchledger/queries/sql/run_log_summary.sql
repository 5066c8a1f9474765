-- Each run's start and its numbers of lines, errors and warnings.
SELECT log_id, run_no, if(run_no > 0, left(arg_min(line_text, line_no), 19), NULL) AS started_at,
       count(*) AS line_count, count(*) FILTER (contains(line_text, '[ERROR]')) AS error_count,
       count(*) FILTER (contains(line_text, '[WARNING]')) AS warning_count,
       CASE WHEN error_count > 0 THEN 'error' WHEN warning_count > 0 THEN 'warning' ELSE 'ok' END AS status
FROM log_lines_by_run GROUP BY log_id, run_no
