-- Every arrival with every rule that it satisfies.
SELECT visit_id, side, priority, channel, priority = min(priority) OVER (PARTITION BY visit_id, side) AS wins
FROM visit_arrivals AS a
JOIN channel_rules AS r
  ON (NOT r.needs_referrer OR a.ref_label IS NOT NULL)
 AND (r.utm_source IS NULL OR r.utm_source = a.utm_source)
 AND (r.utm_medium IS NULL OR r.utm_medium = a.utm_medium)
 AND (r.utm_term IS NULL OR r.utm_term = a.utm_term)
 AND (r.platform_type IS NULL OR r.platform_type = a.platform_type)
 AND (r.ref_domain IS NULL OR r.ref_domain = a.ref_domain)
 AND (r.traffic_type IS NULL OR r.traffic_type = a.traffic_type)
 AND (r.country IS NULL OR r.country = a.country)
 AND (r.browser_language IS NULL OR r.browser_language = a.browser_language)
