WITH numbers AS (SELECT account_number, min(account_id) AS id FROM bank_accounts GROUP BY ALL),
wanted AS (
    SELECT DISTINCT sender.id AS from_account_id, receiver.id AS to_account_id
    FROM payment_requests
    JOIN numbers sender ON sender.account_number = from_account
    JOIN numbers receiver ON receiver.account_number = to_account
    WHERE kind = 'transfer'
)
SELECT from_account_id, to_account_id, count(transaction_id) AS tx_count,
    coalesce(sum(amount_kzt), 0) AS total_kzt, max(created_at) AS last_created_at
FROM wanted LEFT JOIN bank_transactions USING (from_account_id, to_account_id)
GROUP BY ALL
