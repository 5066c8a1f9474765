-- Credit per visit under equal weights.
SELECT * EXCLUDE (model) FROM credit_totals WHERE model = 'linear'
