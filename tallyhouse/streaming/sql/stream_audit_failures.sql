SELECT date_trunc('hour', changed_at) AS hour_start, action, count(*) AS failure_count,
    min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM audit_log WHERE starts_with(action, 'FAILED_') OR action = 'EXCEPTION'
GROUP BY ALL
