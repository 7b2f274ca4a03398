SELECT employees.dept_id AS home_dept_id, projects.dept_id AS host_dept_id, count(*) AS assignment_count,
    count(DISTINCT emp_id) AS employee_count, sum(hours_worked) AS total_hours
FROM (SELECT DISTINCT * FROM assignments) JOIN employees USING (emp_id) JOIN projects USING (project_id)
WHERE home_dept_id <> host_dept_id
GROUP BY ALL
