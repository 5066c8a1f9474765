-- Each channel's daily visits against the median of the week before.
WITH daily AS (
    SELECT source, report_day AS visit_day, count(visit_id) AS visits
    FROM (SELECT source, unnest((SELECT list(report_day) FROM report_days)) AS report_day
          FROM (SELECT DISTINCT last_source AS source FROM report_visits))
    LEFT JOIN report_visits ON last_source IS NOT DISTINCT FROM source AND report_visits.visit_day = report_day
    GROUP BY source, report_day
)
SELECT *, if(visit_day >= DATE '2025-09-08', median(visits) OVER week_before, NULL)::BIGINT AS baseline,
       CASE WHEN coalesce(baseline, 0) < 5 THEN 'unknown' WHEN visits > 2 * baseline THEN 'spike'
            WHEN visits < baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM daily
WINDOW week_before AS (PARTITION BY source ORDER BY visit_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
