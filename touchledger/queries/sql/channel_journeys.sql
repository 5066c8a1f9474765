-- Each user's significant channels up to their first payment, from which the Markov chain is estimated.
WITH first_payments AS (
    SELECT uid, min(created_local) AS converted_at
    FROM flag_payments JOIN identity_members USING (account_id)
    WHERE outcome = 'approved' AND created_local >= TIMESTAMP '2025-09-01' GROUP BY uid
)
SELECT list(last_source ORDER BY visit_ts, visit_id) AS channels, converted_at IS NOT NULL AS converts
FROM report_visits LEFT JOIN first_payments USING (uid)
WHERE uid IS NOT NULL AND is_significant AND (converted_at IS NULL OR visit_ts <= converted_at)
GROUP BY uid, converted_at
