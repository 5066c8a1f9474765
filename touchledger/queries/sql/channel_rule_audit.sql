-- How often each rule matches and wins a last arrival.
SELECT priority, channel_rules.channel, count(visit_id) AS matched_visits, count(*) FILTER (wins) AS won_visits,
       matched_visits > 0 AND won_visits = 0 AS is_shadowed
FROM channel_rules LEFT JOIN (SELECT * FROM rule_matches WHERE side = 'last') USING (priority)
GROUP BY priority, channel_rules.channel
