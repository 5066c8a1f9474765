-- Billed clicks against paid visits, per day and ad.
WITH billed AS (
    SELECT cost_day AS report_day, ad_id, sum(click_count)::BIGINT AS clicks FROM load_ad_costs
    WHERE ad_id IS NOT NULL AND cost_day BETWEEN DATE '2025-09-01' AND DATE '2025-11-30' GROUP BY ALL
), tracked AS (
    SELECT visit_day AS report_day, last_ad_id AS ad_id, count(*) AS seen FROM build_visit_mart
    WHERE last_ad_id IS NOT NULL GROUP BY ALL
)
SELECT report_day, ad_id, coalesce(clicks, 0) AS click_count, coalesce(seen, 0) AS visits,
       click_count - visits AS click_gap,
       CASE WHEN seen IS NULL THEN 'platform' WHEN clicks IS NULL THEN 'tracker' ELSE 'both' END AS found_in
FROM billed FULL JOIN tracked USING (report_day, ad_id)
