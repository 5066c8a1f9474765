-- The payments whose latest state is not approved, nor followed by an approval within the hour.
WITH states AS (
    SELECT * FROM clean_payment_docs QUALIFY dump_day = max(dump_day) OVER (PARTITION BY payment_id)
)
SELECT payment_id, account_id, status, amount, created_local
FROM states AS attempt
ANTI JOIN (SELECT account_id AS payer, created_local AS approved_at FROM states WHERE status = 'approved')
       ON payer = account_id AND approved_at > created_local AND approved_at <= created_local + INTERVAL 1 HOUR
WHERE status <> 'approved' AND created_local IS NOT NULL
