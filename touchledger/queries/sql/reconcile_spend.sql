-- Reported against allocated spend over the cost table's span, in total and per month.
WITH totals AS (
    SELECT coalesce(month, 'total') AS period, coalesce(sum(cost), 0) AS cost, coalesce(sum(ad_cost), 0) AS ad_cost
    FROM (SELECT strftime(cost_day, '%Y-%m') AS month, cost FROM load_ad_costs WHERE cost_day IS NOT NULL
          UNION ALL BY NAME
          SELECT strftime(visit_day, '%Y-%m') AS month, ad_cost FROM allocate_visit_cost
          WHERE visit_day BETWEEN (SELECT min(cost_day) FROM load_ad_costs)
                              AND (SELECT max(cost_day) FROM load_ad_costs)) AS lines
    GROUP BY ROLLUP (month) HAVING grouping(month) = 1 OR count(lines.cost) > 0
)
SELECT period, cost::DOUBLE AS reported, ad_cost::DOUBLE AS allocated,
       if(cost > 0, allocated / reported, NULL) AS coverage,
       CASE WHEN cost <= 0 THEN 'warning' WHEN 10 * ad_cost >= 9 * cost THEN 'ok'
            WHEN 4 * ad_cost >= 3 * cost THEN 'warning' ELSE 'error' END AS status
FROM totals
