-- Visits, users and engagement per audience dimension.
SELECT dimension, dim_value, count(*) AS visits, count(DISTINCT uid) AS users,
       count(*) FILTER (is_new_user) AS new_users,
       avg(duration) AS mean_duration, avg(page_views) AS pages_per_visit, avg(bounce) AS bounce_rate
FROM visits_by_dimension
WHERE dimension IN ('source', 'country', 'city', 'browser', 'device', 'browser_language')
GROUP BY ALL
