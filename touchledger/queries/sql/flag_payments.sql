-- Each payment before the cutoff, judged by the approvals of the following hour.
SELECT payment_id, account_id, amount, created_local,
       CASE WHEN status = 'approved' THEN 'approved'
            WHEN (SELECT min(later.created_local) FROM sync_payments AS later
                  WHERE later.account_id = attempt.account_id AND later.status = 'approved'
                    AND later.created_local > attempt.created_local) <= created_local + INTERVAL 1 HOUR THEN 'retried'
            ELSE 'failed' END AS outcome
FROM sync_payments AS attempt
WHERE created_local < TIMESTAMP '2025-12-01'
