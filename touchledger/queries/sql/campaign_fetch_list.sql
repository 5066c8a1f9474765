-- The directory's campaigns, or the cost table's while the directory is empty.
WITH wanted AS (
    SELECT campaign_id, 'campaigns' AS origin FROM sync_campaigns
    UNION
    SELECT campaign_id, 'ad_costs' FROM load_ad_costs
    WHERE campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sync_campaigns)
)
SELECT *, (SELECT count(*) FROM flatten_ad_pages
           WHERE campaign_id = wanted.campaign_id
             AND snapshot_day = (SELECT max(snapshot_day) FROM flatten_ad_pages)) AS listed_ads
FROM wanted
