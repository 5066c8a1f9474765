-- The labelled registrations that the propensity model is trained and tested on.
SELECT account_id, if(conversion_ts < TIMESTAMP '2025-10-20', 'train', 'test') AS data_split,
       EXISTS (SELECT 1 FROM flag_payments
               WHERE account_id = signups.account_id AND outcome = 'approved'
                 AND created_local BETWEEN conversion_ts AND conversion_ts + INTERVAL 14 DAY)::INTEGER AS label,
       mean_page_views
FROM (SELECT account_id, conversion_ts, coalesce(avg(page_views), 0) AS mean_page_views
      FROM candidate_pairs WHERE kind = 'registration' AND conversion_ts < TIMESTAMP '2025-11-17'
      GROUP BY account_id, conversion_ts) AS signups
