WITH first_pair AS (
    FROM bank_transactions WHERE from_account_id NOTNULL AND to_account_id NOTNULL ORDER BY transaction_id LIMIT 1
)
SELECT 'account' AS search_name, account_id AS row_id, account_number AS row_text, opened_at AS row_time
FROM bank_accounts
WHERE is_active AND account_number = (SELECT arg_min(account_number, account_id) FROM bank_accounts WHERE is_active)
UNION ALL
SELECT 'email', customer_id, email, created_at
FROM bank_customers WHERE lower(email) = (SELECT lower(arg_min(email, customer_id)) FROM bank_customers)
UNION ALL
SELECT 'pair', transaction_id, description, created_at
FROM bank_transactions SEMI JOIN first_pair USING (from_account_id, to_account_id)
UNION ALL
SELECT 'audit', log_id, new_values, changed_at
FROM audit_log WHERE try_cast((try_cast(new_values AS json) -> '$.customer_id')::varchar AS double) = 1
