-- Revenue and return on spend per channel under each model.
SELECT last_source AS source, count(*) AS visits, sum(ad_cost)::DOUBLE AS spend,
       sum(COLUMNS('^approved_sum_(.*)')) AS 'revenue_\1',
       sum(COLUMNS('^approved_sum_(.*)')) / nullif(spend, 0) AS 'roas_\1'
FROM build_visit_mart GROUP BY 1
