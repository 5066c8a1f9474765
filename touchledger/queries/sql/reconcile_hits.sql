-- The hits that each day's visits list, and how many of them were loaded.
WITH per_visit AS (
    SELECT visit_id, count(*) AS listed, count(*) FILTER (hit IN (SELECT hit_id FROM load_hits)) AS found
    FROM (SELECT DISTINCT visit_id, unnest(regexp_extract_all(hit_ids, '[0-9]+')) AS hit FROM load_visits)
    GROUP BY visit_id
)
SELECT visit_ts::DATE AS visit_day, count(*) AS visits, coalesce(sum(listed), 0)::BIGINT AS listed_hits,
       coalesce(sum(found), 0)::BIGINT AS found_hits, count(*) FILTER (listed = found) AS complete_visits
FROM load_visits LEFT JOIN per_visit USING (visit_id) WHERE visit_ts IS NOT NULL GROUP BY 1
