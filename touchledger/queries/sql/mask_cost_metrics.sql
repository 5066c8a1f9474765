-- Slices whose cost metrics are null without spend data.
SELECT last_source AS source, if(is_paid, last_campaign, NULL) AS campaign, device, count(*) AS visits,
       count(ad_cost) AS costed_visits, costed_visits > 0 AS has_cost, sum(approved_sum_last_click) AS revenue,
       sum(ad_cost)::DOUBLE AS spend, revenue / nullif(spend, 0) AS roas, spend / visits AS cost_per_visit
FROM build_visit_mart GROUP BY 1, 2, 3
