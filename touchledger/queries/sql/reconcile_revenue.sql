-- Booked against attributable conversions, per day.
SELECT conversion_ts::DATE AS conversion_day,
       count(*) FILTER (kind = 'payment') AS booked_payments, sum(amount) AS booked_revenue,
       count(*) FILTER (kind = 'registration') AS booked_registrations,
       count(*) FILTER (kind = 'payment' AND candidate_count > 0) AS attributed_payments,
       sum(if(candidate_count > 0, amount, 0)) AS attributed_revenue,
       count(*) FILTER (kind = 'registration' AND candidate_count > 0) AS attributed_registrations,
       attributed_revenue / nullif(booked_revenue, 0) AS coverage
FROM link_conversions WHERE outcome IN ('approved', 'registered') GROUP BY 1
