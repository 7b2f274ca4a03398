WITH mentions AS (
    SELECT DISTINCT transaction_id, unnest([from_account_id, to_account_id]) AS account_id
    FROM bank_transactions
)
SELECT account_id, count(transaction_id) AS blocking_rows, min(transaction_id) AS first_blocker_id,
    sum(count(transaction_id)) OVER () = 0 AS deleted
FROM bank_accounts LEFT JOIN mentions USING (account_id)
WHERE NOT is_active
GROUP BY account_id
