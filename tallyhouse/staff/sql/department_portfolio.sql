SELECT project_id, project_name, projects.budget, dept_id, dept_name
FROM projects FULL JOIN departments USING (dept_id)
