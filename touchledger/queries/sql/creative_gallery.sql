-- A card per open ad.
WITH cards AS (
    SELECT ad_id, ad_state, title, body, href, preview_url, title_history,
           (SELECT count(*) FROM sync_creatives WHERE ad_id = live.ad_id) AS version_count,
           (SELECT coalesce(sum(cost), 0)::DOUBLE FROM load_ad_costs
            WHERE ad_id = live.ad_id::VARCHAR AND cost_day BETWEEN DATE '2025-09-01' AND DATE '2025-11-30') AS spend,
           (SELECT coalesce(sum(approved_sum_last_click), 0) FROM build_visit_mart
            WHERE last_ad_id = live.ad_id::VARCHAR) AS revenue,
           (SELECT max(cost_day) FROM load_ad_costs
            WHERE ad_id = live.ad_id::VARCHAR AND impressions > 0 AND cost_day < DATE '2025-12-01') AS last_active_day
    FROM sync_creatives AS live
    LEFT JOIN sync_images USING (image_hash)
    LEFT JOIN ad_title_history USING (ad_id)
    WHERE valid_to IS NULL
)
SELECT *, if(spend > 0, revenue / spend, NULL) AS roas, if(spend > 0, (revenue - spend) / spend, NULL) AS efficiency,
       coalesce(roas < 1, false) AS to_optimise, coalesce(last_active_day <= DATE '2025-11-17', false) AS to_reactivate
FROM cards
