WITH flags AS (
    SELECT from_account_id AS account_id, amount_kzt, coalesce(amount_kzt > 5000000, false) AS is_large,
        count(created_at) OVER (sent RANGE INTERVAL 1 HOUR PRECEDING) > 10 AS is_frequent,
        count(created_at) OVER (sent RANGE INTERVAL 59999999 MICROSECOND PRECEDING) > 1 AS is_rapid
    FROM bank_transactions
    WINDOW sent AS (PARTITION BY from_account_id ORDER BY created_at)
)
SELECT customer_id, status, count(*) AS flagged_count, count(*) FILTER (is_large) AS large_count,
    count(*) FILTER (is_frequent) AS frequent_count, count(*) FILTER (is_rapid) AS rapid_count,
    count(DISTINCT account_id) AS flagged_accounts, coalesce(sum(amount_kzt), 0) AS flagged_kzt
FROM flags JOIN bank_accounts USING (account_id) JOIN bank_customers USING (customer_id)
WHERE is_large OR is_frequent OR is_rapid
GROUP BY ALL
