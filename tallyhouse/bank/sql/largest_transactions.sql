SELECT transaction_id, created_at, type, from_account_id, amount_kzt, customer_id
FROM bank_transactions LEFT JOIN bank_accounts ON account_id = from_account_id
WHERE status = 'completed' AND amount_kzt IS NOT NULL
ORDER BY amount_kzt DESC, transaction_id
LIMIT 100
