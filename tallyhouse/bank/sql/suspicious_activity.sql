WITH counted AS (
    SELECT *, from_account_id IS NOT NULL AND created_at IS NOT NULL AS has_peers,
        count(*) OVER (sent RANGE INTERVAL 1 HOUR PRECEDING) AS in_hour,
        count(*) OVER (sent RANGE INTERVAL 59999999 MICROSECOND PRECEDING) AS in_minute
    FROM bank_transactions
    WINDOW sent AS (PARTITION BY from_account_id ORDER BY created_at)
)
SELECT transaction_id, from_account_id, created_at, amount_kzt, if(has_peers, in_hour, 0) AS hour_count,
    coalesce(amount_kzt > 5000000, false) AS is_large, hour_count > 10 AS is_frequent,
    has_peers AND in_minute > 1 AS is_rapid
FROM counted
WHERE has_peers OR is_large
