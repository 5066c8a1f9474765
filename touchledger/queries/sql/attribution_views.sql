-- The five measures by the day of the visit, and for single-touch models by the day of the conversion.
SELECT time_mode, model, report_day, source, sum(COLUMNS('^(approved_|failed_|registrations)'))
FROM (SELECT 'touch' AS time_mode, visit_ts::DATE AS report_day, * FROM credit_shares WHERE model <> 'depth_by_age'
      UNION ALL
      SELECT 'event', conversion_ts::DATE, * FROM credit_shares
      WHERE model IN ('last_click', 'first_touch', 'lsig_touch'))
GROUP BY ALL
