-- The conversions without a candidate, and why.
SELECT kind, conversion_id, account_id, conversion_ts, outcome, amount,
       CASE WHEN conversion_ts < TIMESTAMP '2025-09-01' THEN 'before_window' WHEN uid_count = 0 THEN 'no_identity'
            ELSE 'no_earlier_visit' END AS reason
FROM link_conversions WHERE candidate_count = 0
