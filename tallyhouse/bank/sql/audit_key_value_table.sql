WITH parsed AS (SELECT log_id, try_cast(new_values AS json) AS payload FROM audit_log),
keyed AS (SELECT *, unnest(json_keys(payload)) AS json_key FROM parsed WHERE json_type(payload) = 'OBJECT'),
typed AS (SELECT *, lower(json_type(payload -> json_key)) AS held, payload ->> json_key AS content FROM keyed)
SELECT log_id, json_key,
    CASE WHEN held = 'varchar' THEN 'string' WHEN held IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE held END AS value_type,
    CASE WHEN value_type IN ('string', 'boolean') THEN content END AS text_value,
    CASE WHEN value_type = 'number' THEN content::double END AS number_value
FROM typed
