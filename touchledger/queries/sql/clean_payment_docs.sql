-- Every payment document of every dump, with defaults and both clocks.
SELECT payment_id, coalesce(account_id, '') AS account_id, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount,
       coalesce(status, '') AS status, coalesce(provider, '') AS provider,
       created_at AS created_utc, created_at + INTERVAL 3 HOUR AS created_local, dump_day
FROM payment_docs
