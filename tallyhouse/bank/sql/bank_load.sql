WITH customers AS (
    SELECT customer_id AS id, CASE
        WHEN length(iin) > 12 THEN 'bad_iin'
        WHEN status NOT IN ('active', 'blocked', 'frozen') THEN 'bad_status'
        WHEN iin IS NOT NULL AND customer_id > min(customer_id) OVER (PARTITION BY iin) THEN 'duplicate_iin'
        ELSE 'loaded' END AS verdict
    FROM bank_customers
),
accounts AS (
    SELECT account_id AS id, CASE
        WHEN currency NOT IN ('KZT', 'USD', 'EUR', 'RUB') THEN 'bad_currency'
        WHEN account_number IS NOT NULL AND account_id > min(account_id) OVER (PARTITION BY account_number)
            THEN 'duplicate_number'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE verdict = 'loaded')
            THEN 'orphan'
        ELSE 'loaded' END AS verdict
    FROM bank_accounts
),
kept AS (SELECT id FROM accounts WHERE verdict = 'loaded'),
verdicts (table_name, id, verdict) AS (
    SELECT 'bank_customers', * FROM customers
    UNION ALL SELECT 'bank_accounts', * FROM accounts
    UNION ALL SELECT 'exchange_rates', rate_id, 'loaded' FROM exchange_rates
    UNION ALL SELECT 'bank_transactions', transaction_id,
        if(from_account_id IS NOT NULL AND from_account_id NOT IN (FROM kept)
            OR to_account_id IS NOT NULL AND to_account_id NOT IN (FROM kept), 'orphan', 'loaded')
        FROM bank_transactions
    UNION ALL SELECT 'audit_log', log_id,
        if(NOT json_valid(old_values) OR NOT json_valid(new_values), 'bad_json', 'loaded') FROM audit_log
)
SELECT table_name, verdict, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM verdicts GROUP BY ALL
