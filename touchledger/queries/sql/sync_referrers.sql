-- Inviting accounts labelled by their code, then the codes that are not such an account's id.
WITH codes AS (
    SELECT account_id,
           nullif(regexp_replace(affiliate_settings.ref_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS code
    FROM user_docs
), inviters AS (
    SELECT DISTINCT referrer FROM user_docs WHERE referrer <> repeat('0', 24)
)
SELECT referrer AS identifier, coalesce(code, referrer) AS ref_label
FROM inviters LEFT JOIN codes ON account_id = referrer
UNION ALL
SELECT DISTINCT code, code FROM codes WHERE code IS NOT NULL AND code NOT IN (SELECT referrer FROM inviters)
