WITH sheet AS (SELECT DISTINCT * FROM assignments),
counted (dependency, kind, row_count, determinant_count, facts) AS (
    SELECT 'person', 'partial', count(*), count(DISTINCT [emp_id]),
        count(DISTINCT (emp_id, emp_name, emp_department)) FROM sheet
    UNION ALL
    SELECT 'project', 'partial', count(*), count(DISTINCT [project_id]),
        count(DISTINCT (project_id, project_name, supervisor_id)) FROM sheet
    UNION ALL
    SELECT 'supervisor', 'transitive', count(*), count(DISTINCT [supervisor_id]),
        count(DISTINCT (supervisor_id, supervisor_name, supervisor_dept)) FROM sheet
    UNION ALL
    SELECT 'work', 'full', count(*), count(DISTINCT [emp_id, project_id]),
        count(DISTINCT (emp_id, project_id, job_role, hours_worked, assignment_date)) FROM sheet
)
SELECT * EXCLUDE (facts), row_count - determinant_count AS repeated_facts, facts = determinant_count AS holds,
    repeated_facts > 0 AS breaks_bcnf
FROM counted
