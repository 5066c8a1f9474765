-- Each day's pair count, judged by the gains among the last thirty counts.
WITH counts AS (
    SELECT run_day, (SELECT count(DISTINCT (client_id, account_id)) FROM account_sightings
                     WHERE arrived_day <= run_day) AS pair_count
    FROM (SELECT unnest(generate_series(min(arrived_day), DATE '2025-12-01', INTERVAL 1 DAY))::DATE AS run_day
          FROM account_sightings)
), gains AS (
    SELECT run_day, pair_count, [seen[i + 1] - seen[i] FOR i IN range(1, len(seen))] AS gain
    FROM (SELECT *, list(pair_count) OVER (ORDER BY run_day ROWS 29 PRECEDING) AS seen FROM counts)
)
SELECT run_day, pair_count, coalesce(gain[-1], 0) AS delta,
       len(gain) >= 5 AND list_median(gain[:-2]) > 0 AND 10 * delta < 3 * list_median(gain[:-2]) AS is_small,
       len(gain) >= 8 AND list_avg(gain[:-6]) > 0 AND 2 * list_avg(gain[-5:]) < list_avg(gain[:-6]) AS is_slowing,
       CASE WHEN delta < 0 THEN 'error' WHEN is_small OR is_slowing THEN 'warning' ELSE 'ok' END AS status
FROM gains
