-- The first line of each visit among the lines of each day's latest export.
SELECT *
FROM (SELECT * FROM typed_visit_lines
      QUALIFY visit_ts IS NULL OR export_day = max(export_day) OVER (PARTITION BY visit_ts::DATE))
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY visit_id)
