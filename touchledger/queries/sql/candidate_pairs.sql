-- Every conversion with every earlier visit of its account's users.
SELECT all_conversions.*, uid, visit_id, report_visits.visit_ts, last_source AS source, is_significant, is_paid,
       page_views, duration, date_diff('microsecond', report_visits.visit_ts, conversion_ts) / 86400e6 AS age_days,
       is_significant OR NOT bool_or(is_significant) OVER (PARTITION BY kind, conversion_id, uid) AS is_eligible
FROM all_conversions
JOIN identity_members USING (account_id)
JOIN report_visits USING (uid)
JOIN load_visits USING (visit_id)
WHERE report_visits.visit_ts <= conversion_ts
