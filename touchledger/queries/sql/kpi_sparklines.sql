-- Exact unique users per period and for the whole window.
SELECT grain, period_start, count(*) AS visits, count(*) FILTER (is_new_user) AS new_users,
       count(DISTINCT uid) AS users, (SELECT count(DISTINCT uid) FROM report_visits) AS total_users
FROM visits_by_period GROUP BY grain, period_start
