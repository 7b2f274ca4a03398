WITH RECURSIVE links AS (
    SELECT unnest([from_account_id, to_account_id]) AS here, unnest([to_account_id, from_account_id]) AS there
    FROM bank_transactions WHERE amount_kzt > 5000000 AND from_account_id <> to_account_id
),
reached (account_id, origin) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = account_id WHERE origin < there
),
members AS (SELECT account_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
