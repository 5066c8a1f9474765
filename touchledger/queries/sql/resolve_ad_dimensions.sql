-- Content, phrase, ad id and ad title of both arrivals of each visit.
WITH described AS (
    SELECT visit_id, side,
           coalesce(utm_content, if(platform_type IN ('Search', 'Context'), banner_name, NULL)) AS content,
           coalesce(utm_term, if(platform_type IN ('Search', 'Context'), targeting, NULL)) AS phrase,
           if(is_paid AND banner_id <> '0', banner_id, NULL) AS ad_id
    FROM classified_arrivals
), titled AS (
    SELECT described.*, title_history
    FROM described LEFT JOIN ad_title_history ON ad_title_history.ad_id::VARCHAR = described.ad_id
)
SELECT visit_id,
       l.content AS last_content, l.phrase AS last_phrase, l.ad_id AS last_ad_id, l.title_history AS last_ad_title,
       f.content AS first_content, f.phrase AS first_phrase, f.ad_id AS first_ad_id, f.title_history AS first_ad_title
FROM titled AS l JOIN titled AS f USING (visit_id)
WHERE l.side = 'last' AND f.side = 'first'
