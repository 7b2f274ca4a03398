SELECT least(from_account_id, to_account_id) AS lower_account_id,
    greatest(from_account_id, to_account_id) AS higher_account_id
FROM bank_transactions
WHERE status = 'completed' AND from_account_id <> to_account_id
GROUP BY 1, 2 HAVING count(DISTINCT from_account_id) = 2
