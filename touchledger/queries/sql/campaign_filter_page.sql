-- November's totals under each filter value, every value worked out by itself.
WITH november AS (
    SELECT last_campaign, uid, approved_sum_last_click AS revenue, ad_cost
    FROM build_visit_mart WHERE visit_day >= DATE '2025-11-01' AND last_campaign IS NOT NULL
), offered(filter_value) AS (
    SELECT alias FROM campaign_aliases UNION SELECT last_campaign FROM november
), passing(filter_value, last_campaign) AS (
    SELECT filter_value, filter_value FROM offered
    UNION SELECT own.alias, other.alias FROM campaign_aliases own JOIN campaign_aliases other USING (campaign_id)
), tracked AS (
    SELECT filter_value, count(*) AS visits, count(DISTINCT uid) AS users, sum(revenue) AS revenue,
           sum(ad_cost)::DOUBLE AS allocated_spend
    FROM passing JOIN november USING (last_campaign) GROUP BY filter_value
), ads AS (
    SELECT alias AS filter_value, ad_id::VARCHAR AS ad_id, valid_to
    FROM (FROM sync_creatives QUALIFY valid_from = max(valid_from) OVER (PARTITION BY ad_id))
    JOIN campaign_aliases USING (campaign_id)
), billed AS (
    SELECT filter_value, sum(impressions) AS impressions, sum(click_count) AS click_count, sum(cost) AS cost
    FROM ads JOIN load_ad_costs USING (ad_id)
    WHERE cost_day BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' GROUP BY filter_value
)
SELECT filter_value, (SELECT count(*) FROM campaign_aliases WHERE alias = offered.filter_value) AS campaign_count,
       coalesce(visits, 0) AS visits, coalesce(users, 0) AS users, coalesce(revenue, 0) AS revenue, allocated_spend,
       (SELECT count(*) FROM ads WHERE ads.filter_value = offered.filter_value AND valid_to IS NULL) AS cards,
       coalesce(impressions, 0)::BIGINT AS impressions, coalesce(click_count, 0)::BIGINT AS click_count,
       coalesce(cost, 0)::DOUBLE AS billed_spend
FROM offered LEFT JOIN tracked USING (filter_value) LEFT JOIN billed USING (filter_value)
