-- The visitor parameters that show an account on a browser.
SELECT client_id, param_value AS account_id, seen_day, arrived_day
FROM visitor_params
WHERE param_key = 'UserID' AND client_id <> '' AND param_value <> ''
  AND seen_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-01' AND arrived_day <= DATE '2025-12-01'
