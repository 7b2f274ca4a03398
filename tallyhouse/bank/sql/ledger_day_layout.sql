SELECT transaction_id, created_at, from_account_id, to_account_id, amount_kzt, description
FROM bank_transactions
WHERE type = 'transfer' AND created_at >= '2025-06-30' AND created_at < '2025-07-01'
