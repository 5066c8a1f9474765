-- What each referral partner's visits bring under first touch.
SELECT last_ref_label AS ref_label, count(*) AS visits, count(DISTINCT uid) AS users,
       count(*) FILTER (is_new_user) AS new_users, sum(registrations_first_touch)::BIGINT AS registrations,
       sum(approved_count_first_touch)::BIGINT AS payments, sum(approved_sum_first_touch) AS revenue
FROM build_visit_mart WHERE last_ref_label IS NOT NULL GROUP BY 1
