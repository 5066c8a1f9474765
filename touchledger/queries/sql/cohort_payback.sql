-- First-touch revenue by channel, cohort week and weeks since, against the cohort's spend.
WITH weeks AS (
    SELECT source, date_trunc('week', visit_ts)::DATE AS cohort_week,
           ((conversion_ts::DATE - cohort_week) // 7)::INTEGER AS week_no, amount
    FROM attribute_first_touch WHERE outcome = 'approved'
), totals AS (
    SELECT source, cohort_week, week_no, count(*) AS payments, sum(amount) AS revenue,
           sum(sum(amount)) OVER (PARTITION BY source, cohort_week ORDER BY week_no) AS cumulative_revenue,
           (SELECT sum(ad_cost)::DOUBLE FROM build_visit_mart
            WHERE last_source IS NOT DISTINCT FROM source
              AND visit_day BETWEEN cohort_week AND cohort_week + 6) AS cohort_spend
    FROM weeks GROUP BY source, cohort_week, week_no
)
SELECT *, cumulative_revenue / nullif(cohort_spend, 0) AS payback FROM totals
