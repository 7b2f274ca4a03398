SELECT project_id, project_name, projects.budget, dept_name,
    (SELECT count(*) FROM employees WHERE employees.dept_id = projects.dept_id) AS assigned_employees
FROM projects LEFT JOIN departments USING (dept_id)
