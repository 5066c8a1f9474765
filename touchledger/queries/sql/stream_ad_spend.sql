-- Spend per day and campaign.
SELECT cost_day, campaign_id, count(*) AS line_count, sum(COLUMNS('^(impressions|click_count|cost_micros)$'))::BIGINT
FROM load_ad_costs WHERE cost_day IS NOT NULL GROUP BY ALL
