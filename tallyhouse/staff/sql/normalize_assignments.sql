WITH variants (table_name, n) AS (
    SELECT 'person', count(DISTINCT (emp_name, emp_department)) FROM assignments GROUP BY emp_id
    UNION ALL
    SELECT 'project', count(DISTINCT (project_name, supervisor_id)) FROM assignments GROUP BY project_id
    UNION ALL
    SELECT 'supervisor', count(DISTINCT (supervisor_name, supervisor_dept))
    FROM assignments GROUP BY supervisor_id
    UNION ALL
    SELECT 'work', count(DISTINCT (job_role, hours_worked, assignment_date))
    FROM assignments GROUP BY emp_id, project_id
    UNION ALL
    SELECT unnest(['person', 'project', 'supervisor', 'work']), 0
)
SELECT table_name, sum(n)::bigint AS row_count, count(*) FILTER (n > 0) AS key_count,
    count(*) FILTER (n > 1) AS conflicting_keys
FROM variants GROUP BY ALL
