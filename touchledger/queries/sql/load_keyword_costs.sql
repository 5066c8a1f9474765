-- Daily spend per keyword.
SELECT load_seq, export_day, cost_day, campaign_id, campaign_name, ad_group_name, criterion, criterion_type,
       impressions, click_count, cost_micros, cost
FROM cost_rows_by_run
WHERE run = 'current' AND feed = 'keyword_costs'
