-- The three longest stretches without visits.
SELECT (row_number() OVER (ORDER BY day_after - day_before DESC, day_before))::INTEGER AS gap_rank,
       day_before, day_after, (day_after - day_before - 1)::INTEGER AS missing_days
FROM (SELECT visit_day AS day_before, lead(visit_day) OVER (ORDER BY visit_day) AS day_after
      FROM report_visits GROUP BY visit_day)
WHERE day_after - day_before > 1
QUALIFY gap_rank <= 3
