-- Credit per visit by page depth, discounted by age.
SELECT * EXCLUDE (model) FROM credit_totals WHERE model = 'depth_by_age'
