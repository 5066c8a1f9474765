-- The five measures per model, month and channel.
SELECT *, approved_sum / nullif(approved_count, 0) AS mean_payment,
       failed_count / nullif(approved_count + failed_count, 0) AS failure_rate
FROM (SELECT model, date_trunc('month', visit_day)::DATE AS month_start, last_source AS source,
             sum(COLUMNS('^(approved_|failed_|registrations)'))
      FROM visit_credits JOIN report_visits USING (visit_id) GROUP BY ALL)
