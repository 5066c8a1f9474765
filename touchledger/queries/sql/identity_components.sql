-- Spreads the label of each account without a lesser neighbour along shared browsers, and keeps the least.
WITH RECURSIVE links AS (
    SELECT DISTINCT one.account_id, other.account_id AS neighbour
    FROM sync_identity_pairs AS one JOIN sync_identity_pairs AS other USING (client_id)
), reached(account_id, label) AS (
    SELECT account_id, account_id FROM links GROUP BY account_id HAVING account_id = min(neighbour)
    UNION
    SELECT neighbour, label FROM reached JOIN links USING (account_id) WHERE label < neighbour
), components AS (
    SELECT account_id, min(label) AS component_id FROM reached GROUP BY account_id
)
SELECT *
FROM components
JOIN (SELECT component_id, count(DISTINCT account_id) AS account_count, count(DISTINCT client_id) AS client_count,
             count(DISTINCT uid) AS uid_count
      FROM components JOIN sync_identity_pairs USING (account_id) JOIN client_identity USING (client_id)
      GROUP BY component_id) USING (component_id)
