WITH numbers AS (SELECT account_number, min(account_id) AS id FROM bank_accounts GROUP BY ALL)
SELECT seq,
    (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
        + row_number() OVER (ORDER BY requested_at, seq) AS transaction_id,
    sender.id AS from_account_id, receiver.id AS to_account_id, amount, requested_at AS created_at,
    'pending' AS status
FROM (SELECT DISTINCT * FROM payment_requests WHERE kind = 'transfer')
JOIN numbers sender ON sender.account_number = from_account
JOIN numbers receiver ON receiver.account_number = to_account
