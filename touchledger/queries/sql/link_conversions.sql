-- Each conversion with its numbers of users and candidates.
SELECT all_conversions.*,
       (SELECT count(*) FROM identity_members WHERE account_id = all_conversions.account_id) AS uid_count,
       coalesce(candidates, 0) AS candidate_count, coalesce(significant, 0) AS significant_count
FROM all_conversions
LEFT JOIN (SELECT kind, conversion_id, count(*) AS candidates, count(*) FILTER (is_significant) AS significant
           FROM candidate_pairs GROUP BY ALL) USING (kind, conversion_id)
