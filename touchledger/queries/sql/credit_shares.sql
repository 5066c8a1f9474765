-- Every share of every conversion under the five standard models and the depth-by-age model.
WITH weighted AS (
    SELECT unnest(['linear', 'timedecay', 'depth_by_age']) AS model, *,
           unnest([1, pow(0.5, age_days / 7), if(page_views >= 1, page_views, 1) / (1 + age_days)]) AS weight
    FROM candidate_pairs WHERE is_eligible
    UNION ALL BY NAME SELECT 'last_click' AS model, *, 1 AS weight FROM attribute_last_click
    UNION ALL BY NAME SELECT 'first_touch' AS model, *, 1 AS weight FROM attribute_first_touch
    UNION ALL BY NAME SELECT 'lsig_touch' AS model, *, 1 AS weight FROM attribute_last_significant
)
SELECT model, kind, conversion_id, visit_id, conversion_ts, visit_ts, outcome, amount, source,
       weight / sum(weight) OVER (PARTITION BY model, kind, conversion_id) AS share,
       if(outcome = 'approved', share, 0) AS approved_count, approved_count * amount AS approved_sum,
       if(outcome = 'failed', share, 0) AS failed_count, failed_count * amount AS failed_sum,
       if(outcome = 'registered', share, 0) AS registrations
FROM weighted
