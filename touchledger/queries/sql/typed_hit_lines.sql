-- Every hit line with its fields typed.
SELECT hit_id, load_seq, export_day,
       CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND date_time >= '0001'
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS hit_ts,
       TRY_CAST(regexp_extract(is_page_view, '^(-?\d+)(\.0)?$', 1) AS SMALLINT) AS is_page_view,
       TRY_CAST(regexp_extract(not_bounce, '^(-?\d+)(\.0)?$', 1) AS SMALLINT) AS not_bounce
FROM tracker_hits
