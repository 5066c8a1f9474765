-- Credit per visit under the five standard models.
SELECT * FROM credit_totals WHERE model <> 'depth_by_age'
