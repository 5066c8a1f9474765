-- Applies the snapshots one after another. Each step holds the versions that are open after it.
WITH RECURSIVE listings AS (
    SELECT dense_rank() OVER (ORDER BY snapshot_day) AS step, snapshot_day, ad_id, campaign_id, ad_group_id,
           ad_state, status, [ad_type, title, title2, body, href, display_url_path, image_hash] AS content,
           snapshot_day = min(snapshot_day) OVER (PARTITION BY ad_id) AS is_debut
    FROM flatten_ad_pages
), steps AS (
    SELECT step, snapshot_day, count(*) AS listed FROM listings GROUP BY ALL
), deleted AS (
    SELECT snapshot_day, unnest(asked_ids) AS ad_id FROM ad_lookups
    WHERE snapshot_day NOT IN (SELECT snapshot_day FROM ad_lookups WHERE error_code IS NOT NULL)
    EXCEPT
    SELECT snapshot_day, unnest(found_ids) FROM ad_lookups
), open_versions AS (
    SELECT step, ad_id, least(snapshot_day, DATE '2025-01-01') AS valid_from,
           campaign_id, ad_group_id, ad_state, status, content
    FROM listings WHERE step = 1
    UNION ALL
    SELECT merged.*
    FROM (
        SELECT coalesce(s.step, o.step + 1) AS step, coalesce(s.ad_id, o.ad_id) AS ad_id,
               CASE WHEN s.ad_id IS NULL OR o.content IS NOT DISTINCT FROM s.content THEN o.valid_from
                    WHEN s.is_debut THEN least(s.snapshot_day, DATE '2025-01-01') ELSE s.snapshot_day END,
               CASE WHEN s.ad_id IS NOT NULL AND o.content IS DISTINCT FROM s.content THEN s.campaign_id
                    WHEN [o.ad_state, o.status] IS DISTINCT FROM [s.ad_state, s.status]
                    THEN coalesce(s.campaign_id, o.campaign_id) ELSE o.campaign_id END,
               CASE WHEN s.ad_id IS NOT NULL AND o.content IS DISTINCT FROM s.content THEN s.ad_group_id
                    WHEN [o.ad_state, o.status] IS DISTINCT FROM [s.ad_state, s.status]
                    THEN coalesce(s.ad_group_id, o.ad_group_id) ELSE o.ad_group_id END,
               CASE WHEN s.ad_id IS NULL THEN o.ad_state ELSE s.ad_state END,
               CASE WHEN s.ad_id IS NULL THEN o.status ELSE s.status END,
               coalesce(s.content, o.content)
        FROM open_versions AS o
        FULL JOIN (SELECT * FROM listings WHERE step = (SELECT max(step) + 1 FROM open_versions)) AS s
               ON s.ad_id = o.ad_id
    ) AS merged
    JOIN steps ON steps.step = merged.step
    LEFT JOIN listings ON listings.step = merged.step AND listings.ad_id = merged.ad_id
    LEFT JOIN deleted ON deleted.snapshot_day = steps.snapshot_day AND deleted.ad_id = merged.ad_id
    QUALIFY listings.ad_id IS NOT NULL OR deleted.ad_id IS NULL OR steps.listed < 0.8 * count(*) OVER ()
)
SELECT * FROM open_versions JOIN steps USING (step)
