-- The lines of both spend reports that the previous run kept, and those that this run keeps.
WITH delivered AS (
    SELECT 'previous' AS run, * FROM typed_cost_lines WHERE export_day <= DATE '2025-11-24'
    UNION ALL
    SELECT 'current', * FROM typed_cost_lines
), restated AS (
    SELECT * FROM delivered
    QUALIFY cost_day IS NULL OR export_day = max(export_day) OVER (PARTITION BY run, feed, cost_day)
)
SELECT *, (cost_micros::DECIMAL(30, 0) * 0.000001)::DECIMAL(19, 6) AS cost
FROM restated
QUALIFY cost_day IS NULL OR CASE feed
    WHEN 'ad_costs' THEN ad_id IS NULL OR load_seq = min(load_seq) OVER (PARTITION BY run, feed, cost_day, ad_id)
    ELSE campaign_name IS NULL OR ad_group_name IS NULL OR criterion IS NULL
         OR load_seq = min(load_seq) OVER (PARTITION BY run, feed, cost_day, campaign_name, ad_group_name, criterion)
END
