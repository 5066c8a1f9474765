-- Every visit line with its fields cleaned and typed.
SELECT visit_id, load_seq, export_day,
       CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND date_time >= '0001'
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS visit_ts,
       nullif(nullif(COLUMNS('^(client_id|user_hash|ref_from)$'), ''), 'nan'),
       TRY_CAST(regexp_extract(COLUMNS('^(page_views|duration)$'), '^(-?\d+)(\.0)?$', 1) AS INTEGER),
       TRY_CAST(regexp_extract(COLUMNS('^(is_new_client|bounce|device|time_zone|cookies_on|scripts_on)$'),
                               '^(-?\d+)(\.0)?$', 1) AS SMALLINT),
       nullif(nullif(COLUMNS('^(country|city|browser|os_name|start_url|hit_ids|goal_|last_|first_)'), ''), 'nan')
FROM tracker_visits
