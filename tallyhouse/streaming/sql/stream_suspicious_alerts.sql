WITH flags AS (
    SELECT transaction_id, from_account_id, (amount_kzt > 5000000) IS TRUE AS is_large,
        from_account_id IS NOT NULL
            AND count(created_at) OVER (sent RANGE INTERVAL 1 HOUR PRECEDING) > 10 AS is_frequent,
        from_account_id IS NOT NULL
            AND count(created_at) OVER (sent RANGE INTERVAL 59999999 MICROSECOND PRECEDING) > 1 AS is_rapid
    FROM bank_transactions
    WINDOW sent AS (PARTITION BY from_account_id ORDER BY created_at)
)
FROM flags WHERE is_large OR is_frequent OR is_rapid
