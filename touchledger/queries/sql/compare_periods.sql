-- The headline figures of November against those of the thirty days before.
WITH figures AS (
    SELECT is_current,
           [count(visit_id), count(DISTINCT uid), count(*) FILTER (is_new_user),
            coalesce(sum(registrations_last_click), 0), coalesce(sum(approved_count_last_click), 0),
            coalesce(sum(failed_count_last_click), 0), coalesce(sum(approved_sum_last_click), 0), sum(ad_cost)::DOUBLE,
            sum(approved_sum_last_click) / nullif(sum(ad_cost)::DOUBLE, 0)]::DOUBLE[] AS figure
    FROM (VALUES (true, DATE '2025-11-01'), (false, DATE '2025-10-02')) AS periods(is_current, first_day)
    LEFT JOIN build_visit_mart ON visit_day BETWEEN first_day AND first_day + 29
    GROUP BY is_current
), paired AS (
    SELECT unnest(['visits', 'users', 'new_users', 'registrations', 'payments', 'failed_payments', 'revenue', 'spend',
                   'roas']) AS metric,
           unnest((SELECT figure FROM figures WHERE is_current)) AS current_value,
           unnest((SELECT figure FROM figures WHERE NOT is_current)) AS previous_value
)
SELECT *, current_value - previous_value AS abs_change, abs_change / nullif(previous_value, 0) AS rel_change FROM paired
