-- The status and value of each row of the quality report.
WITH latest_run AS (
    SELECT coalesce(max(error_count), 0) AS errors, coalesce(max(warning_count), 0) AS warnings
    FROM (SELECT * FROM run_log_summary ORDER BY started_at DESC NULLS LAST, log_id DESC, run_no DESC LIMIT 1)
)
SELECT check_name, status, duplicates::DOUBLE AS check_value FROM check_duplicates WHERE check_name NOT LIKE '%raw%'
UNION ALL SELECT check_name, status, row_count FROM check_row_counts
UNION ALL SELECT 'fill_rate', coalesce(arg_max(status, through_day), 'error'), arg_max(min_fill, through_day)
          FROM check_fill_rate
UNION ALL SELECT 'identity_growth', coalesce(arg_max(status, run_day), 'ok'), coalesce(arg_max(pair_count, run_day), 0)
          FROM check_identity_growth
UNION ALL SELECT 'freshness', status, age_days FROM check_freshness WHERE is_total
UNION ALL SELECT 'date_gaps', if(count(*) > 0, 'warning', 'ok'), coalesce(max(missing_days), 0) FROM check_date_gaps
UNION ALL SELECT 'spend_coverage', status, coverage FROM reconcile_spend WHERE period = 'total'
UNION ALL SELECT 'log_errors', if(errors > 0, 'error', 'ok'), errors FROM latest_run
UNION ALL SELECT 'log_warnings', if(warnings > 0, 'warning', 'ok'), warnings FROM latest_run
UNION ALL SELECT 'last_run', 'ok', NULL
