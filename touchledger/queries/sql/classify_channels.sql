-- Both channels of each visit.
SELECT visit_id, max(source) FILTER (side = 'last') AS last_source, max(source) FILTER (side = 'first') AS first_source,
       coalesce(last_source NOT IN ('direct', 'internal'), false) AS is_significant,
       bool_or(is_paid) FILTER (side = 'last') AS is_paid
FROM classified_arrivals GROUP BY visit_id
