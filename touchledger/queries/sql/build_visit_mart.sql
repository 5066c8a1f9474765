-- Every visit in the window with everything that is known about it.
SELECT load_visits.*, visit_day, report_visits.uid,
       if(strlen(report_visits.uid) <= 64, report_visits.uid, '#' || sha256(report_visits.uid)) AS user_key,
       uid_source, is_new_user, last_ref_label, ad_cost, cost_basis,
       classify_channels.* EXCLUDE (visit_id), resolve_campaigns.* EXCLUDE (visit_id),
       resolve_ad_dimensions.* EXCLUDE (visit_id), carry_significant.* EXCLUDE (visit_id, run_no),
       coalesce(COLUMNS('(_count|registrations)_(last_click|first_touch|lsig_touch)$'), 0)::BIGINT,
       coalesce(COLUMNS('_sum_|_(linear|timedecay)$'), 0)
FROM report_visits
JOIN load_visits USING (visit_id)
JOIN visit_identity USING (visit_id)
JOIN visit_referrals USING (visit_id)
JOIN classify_channels USING (visit_id)
JOIN resolve_campaigns USING (visit_id)
JOIN resolve_ad_dimensions USING (visit_id)
JOIN carry_significant USING (visit_id)
LEFT JOIN allocate_visit_cost USING (visit_id, visit_day)
LEFT JOIN (
    SELECT visit_id, COLUMNS('^(last_click|first_touch|lsig_touch|linear|timedecay)_(.*)$') AS '\2_\1'
    FROM visit_credits
    PIVOT (sum(approved_count) AS approved_count, sum(approved_sum) AS approved_sum, sum(failed_count) AS failed_count,
           sum(failed_sum) AS failed_sum, sum(registrations) AS registrations
           FOR model IN ('last_click', 'first_touch', 'lsig_touch', 'linear', 'timedecay') GROUP BY visit_id)
) USING (visit_id)
