WITH stated AS (
    SELECT record_id AS customer_id, changed_at AS valid_from, log_id, try_cast(new_values AS json) AS payload, CASE
        WHEN action = 'DELETE' THEN 'deleted'
        WHEN action IN ('INSERT', 'UPDATE') AND json_type(payload -> 'status') = 'VARCHAR' THEN payload ->> 'status'
        END AS status
    FROM audit_log WHERE table_name = 'customers' AND record_id IS NOT NULL AND changed_at IS NOT NULL
),
events AS (
    SELECT customer_id, valid_from, arg_max(status, log_id) AS status FROM stated WHERE status NOTNULL GROUP BY ALL
),
changes AS (
    FROM events QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY customer_id ORDER BY valid_from)
),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM changes),
sent AS (
    SELECT customer_id AS sender, created_at, amount_kzt
    FROM bank_transactions JOIN bank_accounts ON from_account_id = account_id WHERE status = 'completed'
)
SELECT customer_id, valid_from, valid_to, status, count(sender) AS sent_count,
    coalesce(sum(amount_kzt), 0)::decimal(38, 2) AS sent_kzt, status != 'active' AND sent_count > 0 AS is_breach
FROM periods LEFT JOIN sent
    ON sender = customer_id AND created_at >= valid_from AND created_at < coalesce(valid_to, 'infinity')
GROUP BY customer_id, valid_from, valid_to, status
