WITH booked AS (FROM bank_transactions WHERE status = 'completed'),
summed AS (
    SELECT account_id, balance,
        (SELECT coalesce(sum(amount), 0) FROM booked WHERE from_account_id = account_id) AS debits,
        (SELECT coalesce(sum(amount), 0) FROM booked WHERE to_account_id = account_id) AS credits
    FROM bank_accounts
)
SELECT account_id, debits, credits, balance - debits + credits AS new_balance FROM summed
