-- Table sizes now against those that the previous run's deliveries gave.
WITH earlier_visits AS (
    SELECT visit_ts
    FROM (SELECT * FROM typed_visit_lines WHERE export_day <= DATE '2025-11-24'
          QUALIFY visit_ts IS NULL OR export_day = max(export_day) OVER (PARTITION BY visit_ts::DATE))
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY visit_id)
), counts(check_name, row_count, previous_count) AS (
    SELECT 'rows_visits', (SELECT count(*) FROM load_visits), (SELECT count(*) FROM earlier_visits)
    UNION ALL
    SELECT 'rows_mart', (SELECT count(*) FROM report_visits),
           (SELECT count(*) FROM earlier_visits WHERE visit_ts::DATE BETWEEN DATE '2025-09-01' AND DATE '2025-11-23')
    UNION ALL
    SELECT 'rows_app', (SELECT count(*) FROM sync_payments) + (SELECT count(*) FROM sync_registrations),
           (SELECT count(*) FROM payment_docs
            WHERE dump_day = (SELECT max(dump_day) FROM payment_docs WHERE dump_day <= DATE '2025-11-24'))
           + (SELECT count(*) FROM user_docs WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-11-23 23:00:00')
)
SELECT *, if(row_count < previous_count, 'error', 'ok') AS status FROM counts
