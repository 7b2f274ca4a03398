WITH sheet AS (SELECT DISTINCT * FROM assignments),
tested (dependency, key_id, second_id, variant_count, row_count) AS (
    SELECT 'work', emp_id, project_id, count(DISTINCT (job_role, hours_worked, assignment_date)), count(*)
    FROM sheet GROUP BY ALL
    UNION ALL
    SELECT 'person', emp_id, NULL, count(DISTINCT (emp_name, emp_department)), count(*) FROM sheet GROUP BY 2
    UNION ALL
    SELECT 'project', project_id, NULL, count(DISTINCT (project_name, supervisor_id)), count(*)
    FROM sheet GROUP BY 2
    UNION ALL
    SELECT 'supervisor', supervisor_id, NULL, count(DISTINCT (supervisor_name, supervisor_dept)), count(*)
    FROM sheet GROUP BY 2
)
FROM tested WHERE variant_count > 1
