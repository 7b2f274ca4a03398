WITH sources AS (
    SELECT account_number AS from_account, min(account_id) AS source_account_id
    FROM bank_accounts WHERE is_active GROUP BY ALL
),
requests AS (SELECT DISTINCT *, try_cast(payments AS json) AS listed FROM payment_requests)
SELECT seq, CASE
        WHEN kind = 'transfer' AND (from_account || to_account || amount || currency) IS NOT NULL THEN 'transfers'
        WHEN kind = 'salary_batch' AND from_account IS NOT NULL AND json_type(listed) = 'ARRAY' THEN 'payroll'
        ELSE 'dead_letter' END AS route,
    CASE route WHEN 'transfers' THEN 1 WHEN 'payroll' THEN json_array_length(listed)::int END AS payment_count,
    source_account_id
FROM requests LEFT JOIN sources USING (from_account)
