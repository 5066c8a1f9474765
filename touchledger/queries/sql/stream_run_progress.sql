-- Each run's lines up to its abort.
SELECT log_id, run_no,
       CASE WHEN max(abort_line_no) IS NOT NULL THEN 'aborted'
            WHEN run_no < max(run_no) OVER (PARTITION BY log_id) THEN 'ended' ELSE 'open' END AS run_state,
       count(*) AS judged_lines, max(line_no) AS last_line_no, max(errors_seen) AS errors_seen,
       arg_max(CASE WHEN regexp_matches(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND line_text >= '0001'
                    THEN try_strptime(line_text[:19], '%Y-%m-%d %H:%M:%S') END, line_no) AS last_seen_at
FROM log_lines_by_run JOIN run_error_budget USING (log_id, run_no)
WHERE abort_line_no IS NULL OR line_no <= abort_line_no
GROUP BY log_id, run_no
