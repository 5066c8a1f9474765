-- The earliest candidate of each conversion.
SELECT kind, conversion_id, conversion_ts, outcome, amount, visit_id, visit_ts, source
FROM candidate_pairs
QUALIFY row_number() OVER (PARTITION BY kind, conversion_id ORDER BY visit_ts, visit_id) = 1
