-- One registration per account.
SELECT account_id, created_at AS created_utc, created_at + INTERVAL 3 HOUR AS created_local,
       coalesce(platform, '') AS platform
FROM user_docs
