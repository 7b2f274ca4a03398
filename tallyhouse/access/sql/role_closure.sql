WITH RECURSIVE members AS (
    SELECT principal AS member, role_name AS parent FROM access_events
    WHERE action IN ('grant_role', 'revoke_role') AND principal <> role_name
    GROUP BY ALL HAVING arg_max(action, seq) = 'grant_role'
),
paths (principal, role_name, visited) AS (
    SELECT member, parent, [member, parent] FROM members
    UNION ALL
    SELECT DISTINCT ON (principal, parent) principal, parent, list_append(visited, parent)
    FROM paths JOIN members ON member = role_name WHERE NOT list_contains(visited, parent)
)
SELECT principal, role_name, (min(len(visited)) - 1)::int AS hops FROM paths GROUP BY ALL
