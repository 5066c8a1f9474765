-- The visits in the reporting window.
SELECT visit_id, visit_ts, visit_ts::DATE AS visit_day, uid, last_source, is_significant, is_paid,
       uid IS NULL OR visit_no = min(visit_no) OVER (PARTITION BY uid) AS is_new_user
FROM visit_identity JOIN classify_channels USING (visit_id)
WHERE visit_ts >= TIMESTAMP '2025-09-01' AND visit_ts < TIMESTAMP '2025-12-01'
