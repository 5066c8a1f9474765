-- Replays the daily runs one by one, and gives each pair to the first run that saw it.
WITH RECURSIVE runs(run_day, last_rescan) AS (
    SELECT DATE '2025-11-01', NULL::DATE
    UNION ALL
    SELECT run_day + 1,
           CASE WHEN coalesce(run_day - last_rescan >= 7, true)
                     AND run_day >= (SELECT min(greatest(seen_day, arrived_day)) FROM account_sightings)
                THEN run_day ELSE last_rescan END
    FROM runs WHERE run_day < DATE '2025-12-01'
), modes AS (
    SELECT run_day, CASE WHEN run_day - last_rescan < 7 THEN 'incremental' ELSE 'full' END AS mode FROM runs
)
SELECT client_id, account_id, min(run_day) AS added_on, arg_min(mode, run_day) AS added_by
FROM account_sightings
JOIN modes ON seen_day <= run_day AND arrived_day <= run_day AND (mode = 'full' OR run_day - seen_day <= 5)
GROUP BY ALL
