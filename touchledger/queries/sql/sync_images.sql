-- Each image from the latest sound listing that holds it.
WITH sound AS MATERIALIZED (
    SELECT * FROM image_pages
    QUALIFY bool_and(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error')
                          ELSE false END) OVER (PARTITION BY snapshot_day)
), items AS (
    SELECT snapshot_day, page_id, unnest(images) AS item, generate_subscripts(images, 1) AS place
    FROM (SELECT *, json_extract(body, '$.result.AdImages[*]') AS images FROM sound)
)
SELECT item ->> 'AdImageHash' AS image_hash, item ->> 'Name' AS image_name, item ->> 'Type' AS image_type,
       item ->> 'Subtype' AS image_subtype, item ->> 'OriginalUrl' AS original_url, item ->> 'PreviewUrl' AS preview_url
FROM items
WHERE image_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_hash ORDER BY snapshot_day DESC, page_id, place) = 1
