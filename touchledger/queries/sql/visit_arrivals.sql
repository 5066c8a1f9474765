-- Each dated visit twice: with the fields of its last arrival, and with those of its first.
SELECT visit_id, 'last' AS side, country, browser_language, COLUMNS('^last_(.*)') AS '\1'
FROM load_visits JOIN visit_referrals USING (visit_id)
UNION ALL BY NAME
SELECT visit_id, 'first' AS side, country, browser_language, COLUMNS('^first_(.*)') AS '\1'
FROM load_visits JOIN visit_referrals USING (visit_id)
