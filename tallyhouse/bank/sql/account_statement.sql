WITH booked AS (FROM bank_transactions WHERE status = 'completed' AND amount_kzt IS NOT NULL),
legs (transaction_id, leg, account_id, created_at, signed_kzt) AS (
    SELECT transaction_id, 'debit', from_account_id, created_at, -amount_kzt FROM booked
    UNION ALL
    SELECT transaction_id, 'credit', to_account_id, created_at, amount_kzt FROM booked
)
SELECT *, sum(signed_kzt) OVER history AS running_kzt
FROM legs
WHERE account_id IS NOT NULL
WINDOW history AS (PARTITION BY account_id ORDER BY created_at NULLS LAST, transaction_id, leg DESC)
