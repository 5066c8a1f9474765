-- Daily spend per ad.
SELECT load_seq, export_day, cost_day, ad_id, campaign_id, campaign_name, ad_group_name,
       impressions, click_count, cost_micros, cost
FROM cost_rows_by_run
WHERE run = 'current' AND feed = 'ad_costs'
