WITH updates AS (
    SELECT table_name, try_cast(old_values AS json) AS before, try_cast(new_values AS json) AS after
    FROM audit_log WHERE action = 'UPDATE'
),
keyed AS (
    SELECT *, unnest(list_distinct(json_keys(before) || json_keys(after))) AS json_key
    FROM updates WHERE json_type(before) = 'OBJECT' AND json_type(after) = 'OBJECT'
),
compared AS (
    SELECT table_name, json_key, (before -> json_key)::varchar AS a, (after -> json_key)::varchar AS b,
        coalesce(try_cast(a AS double) = try_cast(b AS double), a = b) AS is_same
    FROM keyed
)
SELECT table_name, json_key,
    count(*) FILTER (a IS NULL) AS added_count, count(*) FILTER (b IS NULL) AS removed_count,
    count(*) FILTER (NOT is_same) AS changed_count, count(*) FILTER (is_same) AS unchanged_count
FROM compared GROUP BY ALL
