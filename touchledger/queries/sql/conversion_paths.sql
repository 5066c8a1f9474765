-- Approved payments by their significant channels in the order of first contact.
WITH contacts AS (
    SELECT *, if(is_significant, source, NULL) AS channel FROM candidate_pairs WHERE outcome = 'approved'
    QUALIFY row_number() OVER (PARTITION BY conversion_id, channel ORDER BY visit_ts, visit_id) = 1
), paths AS (
    SELECT conversion_id, account_id, amount,
           coalesce(string_agg(channel, ' > ' ORDER BY visit_ts, visit_id), '') AS channel_path
    FROM contacts GROUP BY conversion_id, account_id, amount
)
SELECT channel_path, count(*) AS payments, count(DISTINCT account_id) AS accounts, sum(amount) AS revenue
FROM paths GROUP BY 1
