-- Unique users in the trailing windows of each day.
SELECT report_day, count(DISTINCT uid) FILTER (visit_day = report_day) AS users_1d,
       count(DISTINCT uid) FILTER (visit_day > report_day - 7) AS users_7d, count(DISTINCT uid) AS users_28d
FROM report_days LEFT JOIN report_visits ON visit_day BETWEEN report_day - 27 AND report_day
GROUP BY report_day
