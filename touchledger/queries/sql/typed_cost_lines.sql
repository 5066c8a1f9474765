-- Every line of both spend reports with its fields cleaned and typed.
SELECT feed, load_seq, export_day,
       CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') AND report_date >= '0001'
            THEN try_strptime(report_date, '%Y-%m-%d')::DATE END AS cost_day,
       TRY_CAST(regexp_extract(campaign_id, '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS campaign_id,
       nullif(nullif(COLUMNS('^(ad_id|campaign_name|ad_group_name|criterion|criterion_type)$'), ''), 'nan'),
       coalesce(TRY_CAST(regexp_extract(impressions, '^(-?\d+)(\.0)?$', 1) AS INTEGER), 0) AS impressions,
       coalesce(TRY_CAST(regexp_extract(click_count, '^(-?\d+)(\.0)?$', 1) AS INTEGER), 0) AS click_count,
       coalesce(TRY_CAST(regexp_extract(cost_micros, '^(-?\d+)(\.0)?$', 1) AS BIGINT), 0) AS cost_micros
FROM (SELECT 'ad_costs' AS feed, * FROM ad_cost_reports
      UNION ALL BY NAME
      SELECT 'keyword_costs' AS feed, * FROM keyword_cost_reports)
