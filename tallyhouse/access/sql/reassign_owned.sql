SELECT schema_name, object_name,
    last(principal ORDER BY seq) FILTER (action IN ('create_object', 'set_owner')) AS old_owner,
    if(old_owner = 'retired_owner', 'db_admin', old_owner) AS new_owner,
    count(DISTINCT seq) FILTER (action = 'grant' AND principal = 'retired_owner') AS dropped_grants
FROM access_events
WHERE schema_name IS NOT NULL AND object_name IS NOT NULL
GROUP BY schema_name, object_name
HAVING bool_or(action = 'create_object')
