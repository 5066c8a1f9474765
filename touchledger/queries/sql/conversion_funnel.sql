-- The last-click funnel per channel and in total.
SELECT grouping(last_source) = 1 AS is_total, last_source AS source, count(*) AS visits, count(DISTINCT uid) AS users,
       sum(registrations_last_click)::BIGINT AS registrations, sum(approved_count_last_click)::BIGINT AS payments,
       registrations / nullif(users, 0) AS user_to_registration,
       payments / nullif(registrations, 0) AS registration_to_payment, payments / nullif(users, 0) AS user_to_payment
FROM build_visit_mart GROUP BY ROLLUP (last_source) HAVING count(*) > 0
