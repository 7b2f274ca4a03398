WITH entries AS (
    SELECT record_id AS transaction_id, count(*) AS n,
        max(try_cast((try_cast(new_values AS json) -> '$.amount')::varchar AS decimal(36, 18))) AS logged
    FROM audit_log
    WHERE table_name = 'transactions' AND action = 'INSERT' AND record_id IS NOT NULL
    GROUP BY ALL
)
SELECT transaction_id, CASE
        WHEN n IS NULL THEN 'not_audited'
        WHEN type IS NULL THEN 'no_transfer'
        WHEN n > 1 THEN 'audited_twice'
        WHEN logged IS DISTINCT FROM amount THEN 'amount_differs' END AS finding,
    coalesce(n, 0) AS entry_count
FROM (FROM bank_transactions WHERE type = 'transfer' AND status = 'completed')
FULL JOIN entries USING (transaction_id)
WHERE finding IS NOT NULL
