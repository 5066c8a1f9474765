-- Return and unit costs of paid visits under the linear model.
SELECT dimension, dim_value, count(*) AS visits, count(DISTINCT uid) AS users,
       count(*) FILTER (is_new_user) AS new_users, sum(registrations_linear) AS registrations,
       sum(approved_count_linear) AS payments, sum(approved_sum_linear) AS revenue, sum(ad_cost)::DOUBLE AS spend,
       revenue / nullif(spend, 0) AS roas, spend / nullif(revenue, 0) AS drr,
       (revenue - spend) / nullif(spend, 0) AS efficiency, spend / visits AS cost_per_visit,
       spend / nullif(users, 0) AS cost_per_user, spend / nullif(new_users, 0) AS cost_per_new_user,
       spend / nullif(registrations, 0) AS cost_per_registration, spend / nullif(payments, 0) AS cost_per_payment
FROM visits_by_dimension
WHERE is_paid AND dimension IN ('campaign', 'content', 'phrase', 'ad_id')
GROUP BY dimension, dim_value
