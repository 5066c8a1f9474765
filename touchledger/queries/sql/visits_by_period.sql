-- Each visit in the window once under each grain.
SELECT unnest(['day', 'week', 'month', 'total']) AS grain,
       unnest([visit_day, date_trunc('week', visit_day)::DATE, date_trunc('month', visit_day)::DATE,
               DATE '2025-09-01']) AS period_start, *
FROM report_visits
