-- The payments and registrations to attribute.
SELECT 'payment' AS kind, payment_id AS conversion_id, account_id, created_local AS conversion_ts, outcome, amount
FROM flag_payments WHERE outcome <> 'retried'
UNION ALL
SELECT 'registration', account_id, account_id, created_local, 'registered', 0
FROM sync_registrations WHERE created_local < TIMESTAMP '2025-12-01'
