-- Every item of every visit's list of goals, counted per channel and goal.
WITH lists AS (
    SELECT visit_id, report_visits.visit_ts, uid, last_source AS source,
           count(*) OVER (PARTITION BY last_source) AS all_visits,
           string_split(regexp_extract(goal_ids, '(?s)^\[(.*)\]$', 1), ',') AS ids,
           string_split(regexp_extract(goal_times, '(?s)^\[(.*)\]$', 1), ',') AS times
    FROM report_visits JOIN load_visits USING (visit_id)
), items AS (
    SELECT *, unnest(ids) AS goal_id, unnest(times) AS written FROM lists
)
SELECT source, goal_id, count(*) AS completions, count(DISTINCT visit_id) AS goal_visits, count(DISTINCT uid) AS users,
       goal_visits / max(all_visits) AS goal_rate,
       avg(CASE WHEN regexp_full_match(written, '''\d{4}-\d\d-\d\d \d\d:\d\d:\d\d''') AND written[2:] >= '0001'
                THEN epoch(try_strptime(written[2:-2], '%Y-%m-%d %H:%M:%S')) - epoch(visit_ts) END) AS mean_seconds
FROM items WHERE goal_id != '' GROUP BY source, goal_id
