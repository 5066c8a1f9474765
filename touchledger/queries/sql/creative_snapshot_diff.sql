-- Each snapshot against the ads that were open after the one before.
WITH open_before AS (
    SELECT days.snapshot_day, ad_id
    FROM creative_replay
    JOIN (SELECT DISTINCT step, snapshot_day FROM creative_replay) AS days ON days.step = creative_replay.step + 1
)
SELECT snapshot_day, ad_id, CASE WHEN open_before.ad_id IS NULL THEN 'snapshot_only' ELSE 'history_only' END AS side
FROM flatten_ad_pages FULL JOIN open_before USING (snapshot_day, ad_id)
WHERE open_before.ad_id IS NULL OR flatten_ad_pages.ad_id IS NULL
