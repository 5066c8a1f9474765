-- Every arrival with the channel of its winning rule.
SELECT visit_arrivals.*, channel AS source, coalesce(starts_with(channel, 'ad_platform'), false) AS is_paid
FROM visit_arrivals LEFT JOIN (SELECT * FROM rule_matches WHERE wins) USING (visit_id, side)
