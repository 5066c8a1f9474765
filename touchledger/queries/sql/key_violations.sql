-- The complete keys that repeat within an export.
WITH keyed AS (
    SELECT 'visits' AS feed, load_seq, export_day, [visit_id] AS parts FROM typed_visit_lines
    UNION ALL
    SELECT feed, load_seq, export_day,
           CASE feed WHEN 'ad_costs' THEN [cost_day::VARCHAR, ad_id]
                     ELSE [cost_day::VARCHAR, campaign_name, ad_group_name, criterion] END
    FROM typed_cost_lines
)
SELECT feed, min(load_seq) AS first_seq, export_day, array_to_string(parts, '|') AS key_text, count(*) AS line_count
FROM keyed WHERE list_count(parts) = len(parts)
GROUP BY feed, export_day, parts HAVING count(*) > 1
