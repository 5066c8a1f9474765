-- The sizes of the creative history and the referral directory.
SELECT (SELECT count(*) FROM sync_creatives) AS version_count,
       (SELECT count(*) FROM sync_creatives WHERE valid_to IS NULL) AS open_versions,
       (SELECT count(valid_to) FROM sync_creatives) AS closed_versions,
       (SELECT count(*) FROM sync_referrers) AS referrer_count,
       (SELECT count(*) FROM sync_referrers WHERE length(identifier) = 24) AS referrer_ids,
       (SELECT count(*) FROM sync_referrers WHERE length(identifier) <> 24) AS referrer_codes
