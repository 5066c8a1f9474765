-- The exact figures that the user sketches estimate.
SELECT grain, period_start, grouping(last_source) = 1 AS all_sources, last_source AS source,
       count(*) AS visits, count(DISTINCT uid) AS users
FROM visits_by_period GROUP BY grain, period_start, ROLLUP (last_source)
