WITH RECURSIVE members AS (
    SELECT principal AS member, role_name AS parent FROM access_events
    WHERE action IN ('grant_role', 'revoke_role') AND principal <> role_name
    GROUP BY ALL HAVING arg_max(action, seq) = 'grant_role'
),
single AS (
    SELECT seq, action, principal, schema_name, object_name AS named,
        unnest(if(privilege = 'ALL',
            ['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER'], [privilege])) AS privilege
    FROM access_events WHERE action IN ('grant', 'revoke') AND principal IS NOT NULL AND privilege IS NOT NULL
),
held (principal, schema_name, object_name, privilege, is_direct) AS (
    SELECT single.principal, schema_name, object_name, single.privilege, true
    FROM single JOIN access_events created USING (schema_name)
    WHERE created.action = 'create_object' AND created.seq < single.seq AND object_name IS NOT NULL
        AND named IN ('*', object_name)
    GROUP BY 1, 2, 3, 4 HAVING arg_max(single.action, single.seq) = 'grant'
    UNION
    SELECT member, schema_name, object_name, privilege, false FROM held JOIN members ON parent = principal
)
SELECT principal, schema_name, object_name, privilege, bool_or(is_direct) AS is_direct FROM held GROUP BY ALL
