WITH pairings AS (
    SELECT dept_id, dept_name, emp_id, first_name || ' ' || last_name AS emp_name, salary,
        project_id, project_name, projects.budget
    FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects USING (dept_id)
)
SELECT row_number() OVER (ORDER BY dept_name, emp_name, dept_id, emp_id, project_id) AS row_no, *
FROM pairings
