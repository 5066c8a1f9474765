-- The aborted runs with their last line.
SELECT budget.log_id, budget.run_no, abort_line_no, reason, line_text
FROM run_error_budget AS budget
JOIN log_lines_by_run AS line ON line.log_id = budget.log_id AND line.line_no = abort_line_no
