-- The five measures per model and credited visit.
SELECT model, visit_id, sum(COLUMNS('^(approved_|failed_|registrations)')) FROM credit_shares GROUP BY ALL
