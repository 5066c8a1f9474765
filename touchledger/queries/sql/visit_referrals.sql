-- The referral partner of each visit and of its user's first visit.
WITH links AS (
    SELECT visit_id, ref_from,
           if(uid IS NULL, ref_from, first_value(ref_from) OVER (PARTITION BY uid ORDER BY visit_no)) AS first_from
    FROM visit_identity JOIN load_visits USING (visit_id)
)
SELECT visit_id, first_from,
       (SELECT ref_label FROM sync_referrers WHERE identifier = ref_from) AS last_ref_label,
       (SELECT ref_label FROM sync_referrers WHERE identifier = first_from) AS first_ref_label
FROM links
