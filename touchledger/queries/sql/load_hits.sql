-- The first line of each hit among the lines of each day's latest export.
SELECT *
FROM (SELECT * FROM typed_hit_lines
      QUALIFY hit_ts IS NULL OR export_day = max(export_day) OVER (PARTITION BY hit_ts::DATE))
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY hit_id)
