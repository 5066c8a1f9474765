-- Each version as it last stood. It ends with the first snapshot after which it was no longer open.
SELECT ad_id, valid_from,
       (SELECT min(snapshot_day) FROM flatten_ad_pages WHERE snapshot_day > final.snapshot_day) AS valid_to,
       campaign_id, ad_group_id, ad_state, status, content[1] AS ad_type, content[2] AS title, content[3] AS title2,
       content[4] AS body, content[5] AS href, content[6] AS display_url_path, content[7] AS image_hash
FROM (SELECT * FROM creative_replay QUALIFY step = max(step) OVER (PARTITION BY ad_id, valid_from)) AS final
