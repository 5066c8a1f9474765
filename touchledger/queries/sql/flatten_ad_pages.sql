-- The first mention of each ad in every snapshot without a failed page.
WITH listed AS (
    SELECT snapshot_day, page_id, unnest(ads) AS ad, generate_subscripts(ads, 1) AS place
    FROM ad_pages
    WHERE snapshot_day NOT IN (SELECT snapshot_day FROM ad_pages WHERE error_code IS NOT NULL)
), typed AS (
    SELECT *, CASE WHEN ad.ad_type = 'TEXT_AD' THEN ad.text_ad END AS texts FROM listed WHERE ad.ad_id IS NOT NULL
)
SELECT snapshot_day, ad.ad_id, ad.campaign_id, ad.ad_group_id, ad.ad_state, ad.status,
       nullif(ad.ad_type, '') AS ad_type, nullif(texts.title, '') AS title, nullif(texts.title2, '') AS title2,
       nullif(CASE WHEN ad.ad_type = 'DYNAMIC_TEXT_AD' THEN ad.dynamic_text_ad.body ELSE texts.body END, '') AS body,
       nullif(texts.href, '') AS href, nullif(texts.display_url_path, '') AS display_url_path,
       nullif(texts.image_hash, '') AS image_hash
FROM typed
QUALIFY row_number() OVER (PARTITION BY snapshot_day, ad.ad_id ORDER BY page_id, place) = 1
