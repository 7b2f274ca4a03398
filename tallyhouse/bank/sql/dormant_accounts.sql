WITH used AS (
    SELECT unnest([from_account_id, to_account_id]) AS account_id
    FROM bank_transactions WHERE created_at >= '2025-06-01'
)
SELECT account_id, customer_id, currency, balance
FROM bank_accounts ANTI JOIN used USING (account_id)
WHERE is_active
