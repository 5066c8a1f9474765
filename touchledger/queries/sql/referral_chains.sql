-- Walks down from the accounts without a parent. Those never reached are in a loop or lead into one.
WITH RECURSIVE parents AS (
    SELECT account_id,
           if(referrer <> repeat('0', 24) AND referrer IN (SELECT account_id FROM user_docs), referrer, NULL) AS parent
    FROM user_docs
), descendants AS (
    SELECT account_id, account_id AS root_id, 0::BIGINT AS depth FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.account_id, root_id, depth + 1 FROM descendants JOIN parents ON parent = descendants.account_id
)
SELECT account_id, root_id, depth, root_id IS NULL AS in_loop,
       (SELECT count(*) FROM parents WHERE parent = accounts.account_id) AS direct_invites
FROM parents AS accounts LEFT JOIN descendants USING (account_id)
