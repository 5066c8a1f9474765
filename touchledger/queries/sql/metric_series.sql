-- Weekly time-decay revenue per city for one filtered audience.
SELECT date_trunc('week', visit_day)::DATE AS period_start, city AS dim_value, count(*) AS visits,
       sum(approved_sum_timedecay) AS metric_value
FROM build_visit_mart
WHERE device IN (1, 2) AND browser_language IN ('ru', 'en')
  AND last_source IN ('ad_platform_search', 'ad_platform_network', 'organic_search')
GROUP BY ALL
