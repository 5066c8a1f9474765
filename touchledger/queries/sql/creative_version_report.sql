-- Each version that was valid in the window, with the cost lines and the visits of its own days.
WITH versions AS (
    SELECT ad_id, valid_from, valid_to, title, body, image_hash,
           greatest(valid_from, DATE '2025-09-01') AS first_day, least(valid_to - 1, DATE '2025-11-30') AS last_day
    FROM sync_creatives
), billed AS (
    SELECT versions.ad_id, valid_from, sum(impressions) AS shown, sum(click_count) AS clicked, sum(cost) AS paid
    FROM versions
    JOIN load_ad_costs ON load_ad_costs.ad_id = versions.ad_id::VARCHAR AND cost_day BETWEEN first_day AND last_day
    GROUP BY ALL
), tracked AS (
    SELECT ad_id, valid_from, count(*) AS visited, sum(approved_sum_last_click) AS earned
    FROM versions
    JOIN build_visit_mart ON last_ad_id = ad_id::VARCHAR AND visit_day BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT ad_id, valid_from, valid_to, title, body, image_hash,
       coalesce(shown, 0)::BIGINT AS impressions, coalesce(clicked, 0)::BIGINT AS click_count,
       coalesce(visited, 0) AS visits, coalesce(earned, 0) AS revenue, coalesce(paid, 0)::DOUBLE AS spend,
       click_count / nullif(impressions, 0) AS ctr, revenue / nullif(spend, 0) AS roas
FROM versions
LEFT JOIN billed USING (ad_id, valid_from)
LEFT JOIN tracked USING (ad_id, valid_from)
WHERE first_day <= last_day
