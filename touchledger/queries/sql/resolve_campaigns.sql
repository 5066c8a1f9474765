-- Both campaigns of each visit.
WITH labels AS (
    SELECT campaign_id::VARCHAR AS id, campaign_name || ' (' || campaign_id || ')' AS label FROM sync_campaigns
), named AS (
    SELECT visit_id, side,
           CASE WHEN ref_label IS NOT NULL THEN ref_label
                WHEN is_paid THEN coalesce(by_click.label, by_tag.label, utm_campaign, click_campaign_name)
                ELSE utm_campaign END AS campaign
    FROM classified_arrivals
    LEFT JOIN labels AS by_click ON by_click.id = click_campaign_id
    LEFT JOIN labels AS by_tag ON by_tag.id = regexp_extract(utm_campaign, '_([0-9]+)$', 1)
)
SELECT visit_id, max(campaign) FILTER (side = 'last') AS last_campaign,
       max(campaign) FILTER (side = 'first') AS first_campaign
FROM named GROUP BY visit_id
