-- Each paid visit with the version of its ad that was valid on its day.
SELECT visit_id, visit_day, last_ad_id AS ad_id, valid_from, title, body, image_hash
FROM report_visits
JOIN resolve_ad_dimensions USING (visit_id)
LEFT JOIN sync_creatives ON sync_creatives.ad_id::VARCHAR = last_ad_id
                        AND valid_from <= visit_day AND visit_day < coalesce(valid_to, DATE '9999-12-31')
WHERE last_ad_id IS NOT NULL
