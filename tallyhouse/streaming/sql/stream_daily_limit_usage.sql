WITH sent AS (
    SELECT from_account_id AS account_id, created_at::date AS day, count(*) AS tx_count,
        coalesce(sum(amount_kzt), 0) AS sent_kzt
    FROM bank_transactions WHERE from_account_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT sent.*, daily_limit_kzt, (sent_kzt > daily_limit_kzt) IS TRUE AS over_limit
FROM sent LEFT JOIN bank_accounts USING (account_id) LEFT JOIN bank_customers USING (customer_id)
