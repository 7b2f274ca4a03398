WITH sent AS (
    SELECT from_account_id AS account_id, count(*) AS n, sum(amount_kzt) AS kzt
    FROM bank_transactions GROUP BY ALL
)
SELECT account_id, account_number, coalesce(n, 0) AS sent_count, coalesce(kzt, 0) AS sent_kzt
FROM bank_accounts LEFT JOIN sent USING (account_id)
