-- Rows beyond the first of each key, per group of tables.
WITH counts(check_name, row_count, key_count) AS (
    SELECT 'duplicates_raw_visits', count(*), count(DISTINCT visit_id) FROM tracker_visits
    UNION ALL SELECT 'duplicates_raw_hits', count(*), count(DISTINCT hit_id) FROM tracker_hits
    UNION ALL SELECT 'duplicates_visits', count(*), count(DISTINCT visit_id) FROM load_visits
    UNION ALL SELECT 'duplicates_app', count(*), count(DISTINCT payment_id) FROM sync_payments
    UNION ALL SELECT 'duplicates_app', count(*), count(DISTINCT account_id) FROM sync_registrations
    UNION ALL SELECT 'duplicates_mart', count(*), count(DISTINCT visit_id) FROM report_visits
)
SELECT check_name, sum(row_count)::BIGINT AS row_count, sum(row_count - key_count)::BIGINT AS duplicates,
       if(duplicates = 0, 'ok', 'error') AS status
FROM counts GROUP BY check_name
