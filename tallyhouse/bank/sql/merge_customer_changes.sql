WITH entries AS (
    SELECT record_id AS customer_id, log_id, action, try_cast(new_values AS json) AS payload
    FROM audit_log WHERE table_name = 'customers' AND record_id IS NOT NULL
    UNION ALL
    SELECT customer_id, -9223372036854775807, 'INSERT',
        json_object('status', status, 'email', email, 'phone', phone)
    FROM bank_customers
),
last_life AS (
    FROM entries
    QUALIFY count(*) FILTER (action = 'DELETE') OVER (PARTITION BY customer_id ORDER BY log_id DESC) = 0
)
SELECT customer_id,
    last(payload ->> 'status' ORDER BY log_id) FILTER (json_type(payload -> 'status') IN ('VARCHAR', 'NULL'))
        AS status,
    last(payload ->> 'email' ORDER BY log_id) FILTER (json_type(payload -> 'email') IN ('VARCHAR', 'NULL'))
        AS email,
    last(payload ->> 'phone' ORDER BY log_id) FILTER (json_type(payload -> 'phone') IN ('VARCHAR', 'NULL'))
        AS phone
FROM last_life
WHERE action IN ('INSERT', 'UPDATE') AND json_type(payload) = 'OBJECT'
GROUP BY customer_id
