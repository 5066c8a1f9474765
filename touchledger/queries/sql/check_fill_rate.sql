-- The fill rates over all visits up to each day, against those of the day before.
WITH rates AS (
    SELECT through_day, count(*) AS row_count, count(uid) / count(*) AS uid_fill,
           count(last_source) / count(*) AS last_source_fill, count(first_source) / count(*) AS first_source_fill,
           count(last_significant_source) / count(*) AS significant_source_fill,
           least(uid_fill, last_source_fill, first_source_fill, significant_source_fill) AS min_fill
    FROM (SELECT DISTINCT visit_day AS through_day FROM report_visits)
    JOIN build_visit_mart ON visit_day <= through_day
    GROUP BY through_day
)
SELECT *, if((lag(min_fill) OVER (ORDER BY through_day) - min_fill)::DECIMAL(15, 14) > 0.02, 'error', 'ok') AS status
FROM rates
