-- Each campaign's latest name, dated by the run that last changed it.
WITH names AS (
    SELECT run, campaign_id, campaign_name FROM cost_rows_by_run WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, campaign_id
                               ORDER BY cost_day DESC NULLS LAST, campaign_name DESC NULLS LAST) = 1
)
SELECT campaign_id,
       CASE WHEN later.run IS NULL THEN earlier.campaign_name ELSE later.campaign_name END AS campaign_name,
       CASE WHEN earlier.run IS NULL THEN DATE '2025-12-01'
            WHEN later.run IS NULL OR earlier.campaign_name IS NOT DISTINCT FROM later.campaign_name
            THEN DATE '2025-11-24' ELSE DATE '2025-12-01' END AS updated_on
FROM (SELECT * FROM names WHERE run = 'previous') AS earlier
FULL JOIN (SELECT * FROM names WHERE run = 'current') AS later USING (campaign_id)
