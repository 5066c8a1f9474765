-- The longest candidate of each conversion, paid ones first.
SELECT kind, conversion_id, conversion_ts, outcome, amount, visit_id, visit_ts, source
FROM candidate_pairs
QUALIFY row_number() OVER (PARTITION BY kind, conversion_id
                           ORDER BY is_paid DESC, duration DESC NULLS LAST, visit_ts DESC, visit_id DESC) = 1
