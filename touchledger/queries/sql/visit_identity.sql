-- Every dated visit with its user and its number among that user's visits.
WITH identified AS (
    SELECT visit_id, visit_ts, coalesce(uid, 'h_' || user_hash, 'c_' || client_id) AS uid,
           CASE WHEN account_count > 1 THEN 'household' WHEN account_count = 1 THEN 'account'
                WHEN user_hash IS NOT NULL THEN 'hash' ELSE 'client_id' END AS uid_source
    FROM load_visits LEFT JOIN client_identity USING (client_id)
    WHERE visit_ts IS NOT NULL
)
SELECT *, if(uid IS NULL, 1, row_number() OVER (PARTITION BY uid ORDER BY visit_ts, visit_id)) AS visit_no
FROM identified
