-- The price of a click to four places, from whole-number arithmetic.
WITH totals AS (
    SELECT basis, cost_day, cost_key, sum(click_count) AS clicks, sum(cost_micros) AS micros
    FROM (SELECT 'keyword' AS basis, cost_day, criterion AS cost_key, click_count, cost_micros FROM load_keyword_costs
          UNION ALL
          SELECT 'ad', cost_day, ad_id, click_count, cost_micros FROM load_ad_costs)
    WHERE cost_day < DATE '2025-12-01' AND cost_key IS NOT NULL
    GROUP BY ALL
)
SELECT basis, cost_day, cost_key, clicks::BIGINT AS click_count, TRY_CAST(micros AS BIGINT) AS cost_micros,
       CASE WHEN clicks > 0
            THEN ((sign(micros) * ((abs(micros) // (10 * clicks) + 5) // 10))::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4)
       END AS cpc
FROM totals
