SELECT project_id, project_name, projects.budget, dept_name, location,
    (SELECT count(*) FROM employees WHERE employees.dept_id = projects.dept_id) AS team_size
FROM projects LEFT JOIN departments USING (dept_id)
