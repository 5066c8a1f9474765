-- Each browser's user and the span of its sightings.
SELECT client_id, uid, account_count, min(seen_day) AS first_seen_day, max(seen_day) AS last_seen_day
FROM account_sightings JOIN client_identity USING (client_id) GROUP BY ALL
