-- Each mart row once under each of the eleven dimensions.
SELECT unnest(['source', 'campaign', 'content', 'phrase', 'ad_title', 'ad_id',
               'browser', 'country', 'city', 'device', 'browser_language']) AS dimension,
       unnest([last_source, last_campaign, last_content, last_phrase, last_ad_title, last_ad_id,
               browser, country, city, device::VARCHAR, browser_language]) AS dim_value,
       visit_day, uid, is_new_user, is_paid, duration, page_views, bounce, ad_cost,
       COLUMNS('^(approved_|registrations_)')
FROM build_visit_mart
