-- Each visit with the dimensions of the latest significant visit of its user, or its own.
WITH donors AS (
    SELECT visit_id, (count(*) FILTER (is_significant) OVER so_far) AS run_no,
           coalesce(last_value(if(is_significant, visit_id, NULL) IGNORE NULLS) OVER so_far, visit_id) AS donor_id
    FROM visit_identity JOIN classify_channels USING (visit_id)
    WINDOW so_far AS (PARTITION BY uid, if(uid IS NULL, visit_id, NULL) ORDER BY visit_no)
)
SELECT donors.visit_id, run_no, last_source AS last_significant_source, last_campaign AS last_significant_campaign,
       last_content AS last_significant_content, last_phrase AS last_significant_phrase,
       last_ad_title AS last_significant_ad_title, last_ad_id AS last_significant_ad_id
FROM donors
JOIN classify_channels ON classify_channels.visit_id = donor_id
JOIN resolve_campaigns ON resolve_campaigns.visit_id = donor_id
JOIN resolve_ad_dimensions ON resolve_ad_dimensions.visit_id = donor_id
