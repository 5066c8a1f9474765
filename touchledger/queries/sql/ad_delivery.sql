-- The platform's figures per campaign and week.
WITH weeks AS (
    SELECT campaign_id, date_trunc('week', cost_day)::DATE AS week_start, sync_campaigns.campaign_name,
           sum(impressions)::BIGINT AS impressions, sum(click_count)::BIGINT AS click_count, sum(cost)::DOUBLE AS spend
    FROM load_ad_costs LEFT JOIN sync_campaigns USING (campaign_id)
    WHERE cost_day BETWEEN DATE '2025-09-01' AND DATE '2025-11-30' GROUP BY ALL
)
SELECT *, click_count / nullif(impressions, 0) AS ctr, spend / nullif(click_count, 0) AS cpc,
       1000 * spend / nullif(impressions, 0) AS cpm
FROM weeks
