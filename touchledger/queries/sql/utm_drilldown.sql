-- Subtotals over all visits down to the source, and over paid visits further down.
WITH levels AS (
    SELECT 0 AS depth, []::VARCHAR[] AS path, * FROM build_visit_mart
    UNION ALL SELECT 1, [last_source], * FROM build_visit_mart
    UNION ALL SELECT 2, [last_source, last_campaign], * FROM build_visit_mart WHERE is_paid
    UNION ALL SELECT 3, [last_source, last_campaign, last_content], * FROM build_visit_mart WHERE is_paid
    UNION ALL SELECT 4, [last_source, last_campaign, last_content, last_phrase], * FROM build_visit_mart WHERE is_paid
)
SELECT depth, path[1] AS source, path[2] AS campaign, path[3] AS content, path[4] AS phrase,
       count(*) AS visits, count(DISTINCT uid) AS users, sum(registrations_lsig_touch)::BIGINT AS registrations,
       sum(approved_count_lsig_touch)::BIGINT AS payments, sum(approved_sum_lsig_touch) AS revenue
FROM levels GROUP BY depth, path
