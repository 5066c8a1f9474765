-- Credit per visit under a half-life of seven days.
SELECT * EXCLUDE (model) FROM credit_totals WHERE model = 'timedecay'
