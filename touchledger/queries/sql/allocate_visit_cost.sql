-- Each paid visit priced by its keyword, else by its ad.
SELECT visit_id, visit_day, coalesce(by_keyword.cpc, by_ad.cpc) AS ad_cost,
       CASE WHEN by_keyword.cpc IS NOT NULL THEN 'keyword' WHEN by_ad.cpc IS NOT NULL THEN 'ad' END AS cost_basis
FROM report_visits
JOIN load_visits USING (visit_id)
LEFT JOIN daily_cpc AS by_keyword
       ON by_keyword.basis = 'keyword' AND by_keyword.cost_day = visit_day
      AND by_keyword.cost_key = if(last_targeting = 'Autotargeting', '---autotargeting',
                                   replace(last_targeting, ' (ad display criteria)', ''))
LEFT JOIN daily_cpc AS by_ad ON by_ad.basis = 'ad' AND by_ad.cost_day = visit_day AND by_ad.cost_key = last_banner_id
WHERE is_paid
