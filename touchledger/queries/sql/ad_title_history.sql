-- Each ad's titles in the order in which they first ran, past ones with their dates.
WITH titles AS (
    SELECT ad_id, min(valid_from) AS since,
           CASE WHEN bool_or(valid_to IS NULL) OR count(*) OVER (PARTITION BY ad_id) = 1 THEN title
                ELSE title || ' [' || strftime(min(valid_from), '%d.%m.%y') || '—'
                     || strftime(max(valid_to), '%d.%m.%y') || ']' END AS line
    FROM sync_creatives WHERE title IS NOT NULL GROUP BY ad_id, title
)
SELECT ad_id, string_agg(line, chr(10) ORDER BY since) AS title_history, count(*) AS title_count
FROM titles GROUP BY ad_id
