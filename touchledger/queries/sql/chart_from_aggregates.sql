-- Weekly totals per campaign, straight from the mart.
SELECT date_trunc('week', visit_day)::DATE AS period_start, last_campaign AS dim_value, count(*) AS visits,
       count(*) FILTER (is_new_user) AS new_users, sum(ad_cost)::DOUBLE AS spend, sum(approved_sum_linear) AS revenue,
       sum(approved_sum_linear) / nullif(sum(ad_cost), 0) AS roas
FROM build_visit_mart GROUP BY period_start, dim_value
