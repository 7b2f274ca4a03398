SELECT log_id, table_name, action, changed_at, new_values
FROM audit_log
WHERE try_cast((try_cast(new_values AS json) -> '$.customer_id')::varchar AS double) = 1
