-- November's cards and totals: billed figures where ads are selected, allocated ones where visits are.
WITH billed AS (
    SELECT * FROM load_ad_costs WHERE cost_day BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
), paid AS (
    SELECT last_ad_id AS ad_id, device, ad_cost, approved_sum_last_click AS revenue
    FROM build_visit_mart WHERE is_paid AND visit_day >= DATE '2025-11-01'
), campaign_ads AS (
    SELECT ad_id::VARCHAR AS ad_id FROM sync_creatives
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY valid_to DESC NULLS FIRST) = 1 AND campaign_id = (
        SELECT campaign_id FROM billed WHERE campaign_id IS NOT NULL GROUP BY 1 ORDER BY sum(cost) DESC, 1 LIMIT 1)
), whole AS (
    SELECT ad_id, impressions, click_count, cost FROM billed UNION ALL BY NAME SELECT ad_id, revenue FROM paid
), entries AS (
    SELECT 'all_paid' AS selection, * FROM whole
    UNION ALL BY NAME SELECT 'campaign' AS selection, * FROM whole WHERE ad_id IN (FROM campaign_ads)
    UNION ALL BY NAME SELECT 'device' AS selection, ad_id, ad_cost AS cost, revenue FROM paid WHERE device = 1
), shown AS (
    SELECT selection, ad_id, to_reactivate, if(selection IN ('all_paid', 'campaign'), 0, NULL) AS no_figure
    FROM (SELECT unnest(['all_paid', 'campaign', 'device', 'direct']) AS selection),
         (SELECT ad_id, to_reactivate FROM creative_gallery UNION ALL SELECT NULL, NULL)
    WHERE selection != 'campaign' OR ad_id IS NULL OR ad_id::VARCHAR IN (FROM campaign_ads)
), summed AS (
    SELECT shown.selection, shown.ad_id, to_reactivate,
           coalesce(sum(impressions), max(no_figure))::BIGINT AS impressions,
           coalesce(sum(click_count), max(no_figure))::BIGINT AS click_count,
           coalesce(sum(cost), max(no_figure))::DOUBLE AS spend, coalesce(sum(revenue), 0) AS revenue
    FROM shown LEFT JOIN entries
      ON entries.selection = shown.selection AND (shown.ad_id IS NULL OR entries.ad_id = shown.ad_id::VARCHAR)
    GROUP BY ALL
)
SELECT * EXCLUDE (to_reactivate), if(spend > 0, revenue / spend, NULL) AS roas,
       if(ad_id IS NULL, NULL, coalesce(roas < 1, false)) AS to_optimise, to_reactivate
FROM summed
