WITH active AS (SELECT emp_id FROM assignments JOIN projects USING (project_id) WHERE status = 'Active')
SELECT emp_id, EXISTS (FROM assignments WHERE assignments.emp_id = employees.emp_id) AS has_assignment,
    (emp_id IN (FROM active)) IS TRUE AS on_active_project,
    NOT EXISTS (FROM assignments WHERE assignments.emp_id = employees.emp_id) AS is_unassigned,
    emp_id NOT IN (SELECT emp_id FROM assignments) AS surely_unassigned
FROM employees
