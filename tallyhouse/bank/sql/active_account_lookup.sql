WITH wanted AS (SELECT DISTINCT unnest([from_account, to_account]) AS account_number FROM payment_requests),
active AS (SELECT DISTINCT ON (account_number) * FROM bank_accounts WHERE is_active ORDER BY account_id)
SELECT account_number, account_id, customer_id, currency, balance
FROM wanted LEFT JOIN active USING (account_number)
WHERE account_number IS NOT NULL
