WITH active AS (SELECT DISTINCT ON (account_number) * FROM bank_accounts WHERE is_active ORDER BY account_id),
judged AS (
    SELECT DISTINCT seq, from_account, to_account, holder.customer_id, holder.status, CASE
        WHEN sender.account_id IS NULL THEN 1
        WHEN receiver.account_id IS NULL THEN 2
        WHEN holder.status <> 'active' THEN 3 END AS failed
    FROM payment_requests
    LEFT JOIN active sender ON sender.account_number = from_account
    LEFT JOIN active receiver ON receiver.account_number = to_account
    LEFT JOIN bank_customers holder ON holder.customer_id = sender.customer_id
    WHERE kind = 'transfer'
)
SELECT seq, coalesce('A00' || failed, 'OK') AS outcome,
    ['accounts', 'accounts', 'customers'][failed] AS table_name,
    ['FAILED_FROM', 'FAILED_TO', 'FAILED_STATUS'][failed] AS action,
    if(failed = 3, customer_id, NULL) AS record_id,
    [to_json({from_account: from_account}), to_json({to_account: to_account}), to_json({status: status})]
        [failed]::varchar AS new_values
FROM judged
