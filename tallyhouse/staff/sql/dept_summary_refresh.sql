WITH pairings AS (
    SELECT dept_id, dept_name, emp_id, salary, project_id, projects.budget,
        rank() OVER (PARTITION BY dept_id ORDER BY project_id) = 1 AS on_first_project,
        rank() OVER (PARTITION BY dept_id ORDER BY emp_id) = 1 AS of_first_employee
    FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects USING (dept_id)
)
SELECT dept_id, dept_name,
    count(emp_id) AS total_employees, ifnull(sum(salary), 0) AS total_salaries,
    count(project_id) AS total_projects, ifnull(sum(budget), 0) AS total_project_budget,
    count(DISTINCT emp_id) AS employee_count, ifnull(sum(salary) FILTER (on_first_project), 0) AS salary_sum,
    count(DISTINCT project_id) AS project_count, ifnull(sum(budget) FILTER (of_first_employee), 0) AS budget_sum
FROM pairings GROUP BY ALL
